"""Secret scan: fixed patterns, and probabilistic automata inferred from the credentials they find.

The patterns find credentials of known formats and so label them. From a bounded
sample of each format, and one of ordinary long words, an automaton is inferred:
the prefix tree of the examples is reduced by merging states whose futures are
statistically alike, which leaves a grammar that also accepts unseen strings of the
format. Every long run of credential characters in the corpus is then scored by
how much likelier a credential automaton makes it than the ordinary one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import inf, log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.storage import row_slices, stored

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = re.compile(r"passw|secret|token|api_?key", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST = {"assign": 12, "access": 18, "hex": 16}
#: Shortest run of credential characters that is scored.
LEAST_CANDIDATE = 12
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.=-]{{{LEAST_CANDIDATE},}}")
#: Examples of a format that its automaton is inferred from at most, and their longest length.
EXAMPLES = 400
EXAMPLE_LENGTH = 200
#: Natural-log likelihood ratio from which a candidate counts as a credential.
MARGIN = 10.0
#: Confidence parameter of the merge test; smaller values merge more.
ALPHA = 0.01

Span = tuple[str, int, int]


def symbol(character: str) -> str:
    """Character class: digits, the hexadecimal letters, other lower-case letters, capitals; punctuation stands for itself."""
    if character.isdigit():
        return "0"
    if character.isalpha():
        return "A" if character.isupper() else "a" if character <= "f" else "g"
    return character


_SYMBOLS = str.maketrans({chr(c): symbol(chr(c)) for c in range(128)})


def pattern_spans(text: str) -> list[Span]:
    """Credentials of known formats: ``(kind, start, end)`` in code points, the end exclusive; sorted."""
    found = []
    if ASSIGN_WORDS.search(text):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST["assign"]]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def other_runs(text: str, found: list[Span]) -> Iterator[tuple[int, int]]:
    """What the sorted spans ``found`` leave of every run of credential characters, if it is long enough to score."""
    at = 0
    for run in CANDIDATE.finditer(text):
        start, end = run.span()
        while at < len(found) and found[at][1] < end:
            if found[at][1] - start >= LEAST_CANDIDATE:
                yield start, found[at][1]
            start = max(start, found[at][2])
            at += 1
        if end - start >= LEAST_CANDIDATE:
            yield start, end


class Automaton:
    """Probabilistic automaton over character classes.

    Per state: how many examples reached it, how many ended there, and by symbol
    the next state and how many took that way.
    """

    def __init__(self, examples: Iterable[str], alpha: float = ALPHA):
        self.states: list[list] = [[0, 0, {}]]
        for word in examples:
            at = self.states[0]
            at[0] += 1
            for sign in word.translate(_SYMBOLS):
                if sign not in at[2]:
                    at[2][sign] = [len(self.states), 0]
                    self.states.append([0, 0, {}])
                way = at[2][sign]
                way[1] += 1
                at = self.states[way[0]]
                at[0] += 1
            at[1] += 1
        self.spread = sqrt(log(2 / alpha) / 2)
        self._merge_alike()

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        """Hoeffding's bound on the difference of two observed shares."""
        return bool(n and m) and abs(a / n - b / m) > self.spread * (1 / sqrt(n) + 1 / sqrt(m))

    def _alike(self, one: int, two: int) -> bool:
        """Whether two states end and go on with like shares, and so do the states that follow."""
        open_pairs = [(one, two)]
        while open_pairs:
            (n, end_n, ways_n), (m, end_m, ways_m) = (self.states[i] for i in open_pairs.pop())
            if self._differ(end_n, n, end_m, m):
                return False
            for sign in ways_n.keys() | ways_m.keys():
                (to_n, count_n), (to_m, count_m) = ways_n.get(sign, (None, 0)), ways_m.get(sign, (None, 0))
                if self._differ(count_n, n, count_m, m):
                    return False
                if count_n and count_m:
                    open_pairs.append((to_n, to_m))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add a state whose successors still form a tree to another state."""
        open_pairs = [(into, tree)]
        while open_pairs:
            target, source = (self.states[i] for i in open_pairs.pop())
            target[0] += source[0]
            target[1] += source[1]
            for sign, (to, count) in source[2].items():
                if sign in target[2]:
                    target[2][sign][1] += count
                    open_pairs.append((target[2][sign][0], to))
                else:
                    target[2][sign] = [to, count]

    def _merge_alike(self) -> None:
        """Settle states from the root on; each next one joins the first settled state that it is like."""
        settled = [0]
        while True:
            known = set(settled)
            edge = [(-way[1], state, sign) for state in settled for sign, way in self.states[state][2].items() if way[0] not in known]
            if not edge:
                return
            _, state, sign = min(edge)
            new = self.states[state][2][sign][0]
            for old in settled:
                if self._alike(old, new):
                    self.states[state][2][sign][0] = old
                    self._fold(old, new)
                    break
            else:
                settled.append(new)

    def log_likelihood(self, word: str) -> float:
        """Log probability of the word's classes and end; unseen steps count as one in a thousand."""
        total, at = 0.0, self.states[0]
        for sign in word.translate(_SYMBOLS):
            way = at[2].get(sign)
            if way is None:
                total -= log(1000)
                continue
            total += log(way[1] / at[0])
            at = self.states[way[0]]
        return total + log(max(at[1] / at[0], 0.001))


class FormatModel:
    """Automata of the credential formats, and of ordinary words."""

    def __init__(self, credentials: dict[str, list[str]], ordinary: list[str]):
        self.formats = {kind: Automaton(words) for kind, words in credentials.items() if words}
        self.ordinary = Automaton(ordinary) if ordinary else None

    def score(self, word: str) -> float:
        """Log likelihood ratio of the best format against ordinary words."""
        if not self.formats or self.ordinary is None:
            return -inf
        return max(automaton.log_likelihood(word) for automaton in self.formats.values()) - self.ordinary.log_likelihood(word)


_FOUND = "array<struct<kind:string,start:long,end:long,value:string>>"
_ARROW_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))


def _candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Pattern credentials and, as kind ``format``, other long runs of credential characters of every document."""

    def find(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(rows):
            column = []
            for text in part.column(1).to_pylist():
                text = text or ""
                found = pattern_spans(text)
                values = [(kind, a, b, ASSIGN.match(text, a, b)[1] if kind == "assign" else text[a:b]) for kind, a, b in found]
                column.append([dict(zip(("kind", "start", "end", "value"), x)) for x in [*values, *(("format", a, b, text[a:b]) for a, b in other_runs(text, found))]])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(column, _ARROW_FOUND)], names=["id", "found"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(find, f"id {texts.schema['id'].dataType.simpleString()}, found {_FOUND}")


def fit_formats(found: DataFrame, examples: int = EXAMPLES) -> FormatModel:
    """Infer automata from at most ``examples`` distinct credentials a kind, taken by hash, and as many ordinary words.

    Ordinary words are candidates without a digit. Values of over ``EXAMPLE_LENGTH`` characters are no examples.
    """
    values = found.select(F.explode("found").alias("x")).select("x.kind", "x.value").filter(F.length("value") <= EXAMPLE_LENGTH).distinct()
    values = stored(values, "credential-values")

    def some(rows: DataFrame) -> list[str]:
        return [value for (value,) in rows.select("value").orderBy(F.xxhash64("value"), "value").limit(examples).collect()]

    credentials = {kind: some(values.filter(F.col("kind") == kind)) for kind in KINDS[:-1]}
    return FormatModel(credentials, some(values.filter((F.col("kind") == KINDS[-1]) & ~F.col("value").rlike("[0-9]"))))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", margin: float = MARGIN) -> DataFrame:
    """``(id, spans)`` of every row: credentials as ``(kind, start, end)``, sorted by start and kind.

    Spans of kind ``format`` come from the inferred automata, the others from the patterns. A
    null text is empty and has none. If the corpus has no credential of any known format,
    nothing labels one, and there are no ``format`` spans.
    """
    found = stored(_candidates(docs, id_col, text_col), "secret-candidates")
    model = found.sparkSession.sparkContext.broadcast(fit_formats(found))
    kind = found.schema["id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def score(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(rows):
            column = []
            for entries in part.column(1).to_pylist():
                kept = [(x["kind"], x["start"], x["end"]) for x in entries if x["kind"] != "format" or model.value.score(x["value"]) >= margin]
                column.append([dict(zip(("kind", "start", "end"), span)) for span in in_order(kept)])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(column, spans)], names=["id", "spans"])

    return found.mapInArrow(score, f"id {kind}, spans array<struct<kind:string,start:long,end:long>>").withColumnRenamed("id", id_col)
