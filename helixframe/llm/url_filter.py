"""URL filter: names are split into words, and a naive Bayes classifier scores the words.

Host and path names often run words together. Each distinct name is split by the
Viterbi algorithm under a unigram model whose word counts come from the text of
all pages. Multinomial naive Bayes, fitted on the words of labelled names, then adds up what each word says for blocking. Names are split once however many
urls share them. Explicit rules go before the classifier.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixframe.llm.storage import stored

#: Longest word of the unigram model.
WORD_LETTERS = 24
#: Labelled words count in the unigram model as if one in so many words were each of them.
KNOWN_SHARE = 100_000
#: Share of urls that are to be blocked before anything is known of them.
PRIOR = 0.2

#: Names of sites that are to be blocked, and of ordinary ones, in words.
BLOCK_NAMES = (
    "cheap pills, cheap meds, online pharmacy, viagra online, pill shop, adult video, adult chat, adult x, xxx videos, free porn, porn tube, sex cams,"
    " live sex, nude girls, hot singles, escort girls, casino bonus, online casino, slot machine, free spins, poker bonus, bet online, sports betting,"
    " gambling site, jackpot win, spam farm, link farm, seo spam, click bait, free iphone, win prizes, lucky winner, cracked games, warez download,"
    " keygen crack, torrent movies, pirate movies, payday loan, quick loan, easy cash, get rich quick, crypto doubler, malware host, phishing login,"
    " fake watches, replica bags, diet pills, weight loss pills"
).split(", ")
ALLOW_NAMES = (
    "city library, daily news, local news, weather report, science journal, open university, high school, history museum, art gallery, health clinic,"
    " city hospital, cooking recipes, garden blog, travel guide, railway timetable, football club, music festival, book review, film review,"
    " software docs, developer guide, open source, data archive, public records, government office, parliament debates, law review, finance news,"
    " business weekly, car repair, bike shop, hardware store, furniture shop, family photos, personal blog, research lab, physics notes,"
    " math lectures, language course, online dictionary, free encyclopedia, forum help, support center, contact page, video lessons, chess games,"
    " easy recipes, book club, site map"
).split(", ")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), pattern, group) for group in (1, 2))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule ``host/path`` that covers the url's host or a parent domain and starts its path, and its verdict."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit("/" + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def names_in(text: Column) -> Column:
    """Runs of letters, lower-cased."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda name: name != "")


def word_counts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``(word, n)`` over the visible text of all pages."""
    shown = F.regexp_replace(F.coalesce(html_col, F.lit("")), r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = pages.select(F.explode(names_in(shown)).alias("word"))
    return words.filter(F.length("word") <= WORD_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def best_split(name: str, words: dict[tuple[int, int], float], total: float) -> list[str]:
    """The likeliest split; ``words`` has the count of each known word at (start, end).

    Unknown pieces get likelier the shorter they are, ten times for each letter.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - WORD_LETTERS), end):
            count = words.get((start, end))
            chance = log(count / total) if count else log(10 / total) - (end - start) * log(10)
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    pieces, end = [], len(name)
    while end:
        start = best[end][1]
        pieces.append(name[start:end])
        end = start
    return pieces[::-1]


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``(name, words)``: each distinct ``name`` split by the unigram counts ``(word, n)``.

    Only the words that occur in a name are brought to it, so the model may be of any size.
    """
    total = float(counts.agg(F.sum("n")).first()[0] or 1)
    size = F.length("name")
    starts = F.sequence(F.lit(1), size)
    places = names.select("name", F.explode(starts).alias("start")).select(
        "name", "start", F.explode(F.sequence("start", F.least(size, F.col("start") + WORD_LETTERS - 1))).alias("end")
    )
    pieces = places.withColumn("word", F.expr("substring(name, start, end - start + 1)")).join(counts, "word")
    known = pieces.groupBy("name").agg(F.collect_list(F.struct((F.col("start") - 1).alias("start"), "end", F.col("n").cast("double").alias("n"))).alias("known"))

    def split(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(0).to_pylist()
            found = [best_split(t, {(k["start"], k["end"]): k["n"] for k in ks or ()}, total) for t, ks in zip(texts, batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["name", "words"])

    return names.join(known, "name", "left").mapInArrow(split, "name string, words array<string>")


def fit_bayes(words: DataFrame) -> DataFrame:
    """``(word, weight)`` from ``(word, block)``: the log odds, with add-one smoothing, that a word speaks for blocking."""
    bad, good = (F.sum(side.cast("long")) for side in (F.col("block"), ~F.col("block")))
    counts = words.groupBy("word").agg(bad.alias("bad"), good.alias("good"))
    all_bad, all_good, size = (n or 0 for n in counts.agg(F.sum("bad"), F.sum("good"), F.count(F.lit(1))).first())
    share = F.log((F.col("bad") + 1) / (all_bad + size)) - F.log((F.col("good") + 1) / (all_good + size))
    return counts.select("word", share.alias("weight"))


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    block_names: Iterable[str] = BLOCK_NAMES,
    allow_names: Iterable[str] = ALLOW_NAMES,
    prior: float = PRIOR,
) -> DataFrame:
    """``(id, host, path, rule, verdict, score)`` of every page.

    The verdict is that of the longest matching rule, else ``block`` if the words of host and
    path make it likelier than not, else ``allow``; ``score`` is the log odds for
    blocking. Words seen in no labelled name say nothing. A null url has an empty
    host and path and is allowed. Ids are unique. Rules and labelled names are short lists.
    """
    host, path = split_url(F.col(url_col))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumns({"rule": rule, "ruled": verdict})
    labelled = [(word, block) for names, block in ((block_names, True), (allow_names, False)) for name in names for word in name.split()]
    labelled = pages.sparkSession.createDataFrame(labelled, "word string, block boolean")

    counts = stored(word_counts(pages, html_col), "word-counts")
    known = max(1, (counts.agg(F.sum("n")).first()[0] or 0) // KNOWN_SHARE)
    counts = counts.unionByName(labelled.select("word", F.lit(known).alias("n")).distinct()).groupBy("word").agg(F.max("n").alias("n"))
    parts = urls.select("id", F.explode(names_in(F.concat("host", F.lit("/"), "path"))).alias("name"))
    split = segment_names(parts.select("name").distinct(), counts)
    words = split.select("name", F.explode("words").alias("word"))
    scored = words.join(fit_bayes(labelled), "word").groupBy("name").agg(F.sum("weight").alias("weight"))
    by_page = parts.join(scored, "name").groupBy("id").agg(F.sum("weight").alias("weight"))
    judged = urls.join(by_page, "id", "left").withColumn("score", F.coalesce("weight", F.lit(0.0)) + log(prior / (1 - prior)))
    verdict = F.coalesce("ruled", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "score")
