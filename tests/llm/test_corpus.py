"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import os
import random
import time
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from helixframe.llm import block_naming, decontamination, html_text, packing, quality, secrets_scan, simhash, token_records, url_filter, warc
from helixframe.llm.components import components
from helixframe.llm.text import ascii_lower
from helixframe.llm.tokens import WordTokenizer

SYLLABLES = "ka lo mi ne ru ta vo shi bel dor".split()
DOC_SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, component string, kept string, id string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Null, empty, very long, equal, almost equal and non-ASCII texts."""
    rng = random.Random(5)
    long = prose(rng, 9000)
    found = [None, "", " \n ", "one", "One", "É a", "é a", long, long.upper(), long + " end", long[:-1] + "x", *(prose(rng, rng.randint(2, 60)) for _ in range(40))]
    found += [found[20]] * 5 + [found[21] + ".", "a   b\t\tc \n d", "<|endoftext|> don't stop"]
    return dict(enumerate(found, 100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with further columns whose names operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "s", "en", None if t is None else len(t), "c", "k", "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOC_SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOC_SCHEMA)


def test_ascii_lower_keeps_other_capitals(spark):
    rows = spark.createDataFrame([("ÀB",), ("AB",), (None,)], "t string").select(ascii_lower(F.col("t"))).collect()
    assert [r[0] for r in rows] == ["Àb", "ab", ""]


@pytest.mark.parametrize("options", [{}, {"block_bytes": 7, "hasher": lambda *c: F.pmod(F.xxhash64(*c), F.lit(3))}])
def test_exact_copies_share_a_name(docs, texts, nothing, options):
    """The second case has names collide at every level unless contents are compared."""
    some = docs.filter("length(text) < 400 or text is null") if options else docs
    normal = {r.doc_id: "".join(c.lower() if c.isascii() else c for c in texts[r.doc_id] or "") for r in some.select("doc_id").collect()}
    groups = defaultdict(list)
    for i, text in normal.items():
        groups[text].append(i)
    found = {r.doc_id: (r.keep_id, r.group_size) for r in block_naming.duplicate_groups(some, **options).collect()}
    assert found == {i: (max(groups[t]), len(groups[t])) for i, t in normal.items()}
    assert block_naming.duplicate_groups(nothing).isEmpty()


def test_dropping_exact_copies_keeps_columns(docs, texts):
    kept = block_naming.drop_exact_copies(docs)
    assert kept.schema == docs.schema and kept.count() == len({(t or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for t in texts.values()})


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


@pytest.mark.parametrize("tree_nodes", [4096, 5])
def test_near_links_join_all_close_fingerprints(spark, tree_nodes):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values)[:30]:
        for _ in range(4):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            values.add(value)
    values = sorted(values)
    rows = [(n, v - (1 << 64) if v >> 63 else v) for n, v in enumerate(values)]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, fingerprint long"), 3, tree_nodes)
    top = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= 3:
                low, high = sorted((top[a], top[b]))
                top = [low if t == high else t for t in top]
    found = {r.node: r.component for r in components(links).collect()}
    assert [found.get(n, n) for n in range(len(values))] == top


def test_near_duplicates_by_fingerprint(docs, texts, nothing):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert found.keys() == texts.keys()
    assert found[100].fingerprint == found[101].fingerprint == 0 and found[102].component_id == 100
    assert found[107].component_id == found[108].component_id == found[109].component_id == 107
    assert simhash.near_duplicate_groups(nothing).isEmpty()
    assert simhash.drop_near_copies(docs).schema == docs.schema


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_tokenizer_equals_whole_texts(texts, name):
    encoder = WordTokenizer(tokenizer(name))
    odd = ["  a", "a \n b", "x\n\n y", "x\n\n", "'street we're", "İst ΣΑΣ ß Ünï", "a\x1cb", "日本 語。", "12 34,5 a1.", "x\0y z", " ,", "é́ é e"]
    for text in [*odd, *(t or "" for t in texts.values())]:
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == whole


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_tokenizer_on_turkish_capitals_and_special_tokens(name):
    """Lower-casing some capitals adds a mark, and special tokens cut a text wherever they stand."""
    rng = random.Random(12)
    pieces = ["BELEDİYESİ", "İ", "Iı", "ÇAĞRI", "<|endoftext|>", "</s>", "<s>", "<unk>", ".", ",", "!", " ", " ", "\n", "\n\n", "a", "don't", "\u0307", "İ.", "x,"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(3000)]
    path = tokenizer(name)
    whole = Tokenizer.from_file(path)
    for text, found in zip(texts, WordTokenizer(path).encode(texts)):
        assert np.frombuffer(found, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_token_records_round_trip(spark, docs, texts, nothing):
    path = tokenizer("byte_bpe_50k.json")
    files = token_records.write_token_records(docs, path)
    encoder, start = WordTokenizer(path), 0
    found = {r.doc_id: r for r in token_records.read_token_records(spark, files).collect()}
    for i, text in sorted(texts.items()):
        ids = encoder.encode([text or ""])[0] + bytes(4)
        assert (found[i].start, bytes(found[i].ids)) == (start, ids)
        start += len(ids) // 4
    last_first = [record[0] for record in token_records.read_by_index(files[0], [1, 0])]
    assert last_first == sorted(last_first, reverse=True)
    assert token_records.read_token_records(spark, token_records.write_token_records(nothing, path)).isEmpty()


def test_damaged_record_is_found():
    import io

    record = bytearray(token_records.frame(7, np.array([1, 70_000], "<u4")))
    assert token_records.read_record(io.BytesIO(record))[1].tolist() == [1, 70_000]
    record[20] ^= 1
    with pytest.raises(ValueError):
        token_records.read_record(io.BytesIO(record))


def test_least_slack_equals_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        pieces = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        sums = {0}
        for piece in pieces:
            sums |= {s + piece for s in sums}
        counts, capacity = Counter(pieces), rng.randint(1, 90)
        chosen = packing.least_slack(counts, capacity)
        assert all(chosen[x] <= counts[x] for x in chosen)
        assert sum(x * n for x, n in chosen.items()) == max(s for s in sums if s <= capacity)


@pytest.mark.parametrize("window", [2_000_000, 100])
def test_packing_has_every_token_once_and_no_padding(docs, texts, nothing, window):
    path = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, capacity=256, window_tokens=window).orderBy("doc_id", "start").collect()
    encoder, found, sequences = WordTokenizer(path), defaultdict(bytes), defaultdict(list)
    for row in rows:
        assert row.start == len(found[row.doc_id]) // 4
        found[row.doc_id] += bytes(row.ids)
        sequences[row.sequence_id].append((row.offset, len(row.ids) // 4))
    assert found == {i: encoder.encode([t or ""])[0] + (2).to_bytes(4, "little") for i, t in texts.items()}
    for pieces in sequences.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total <= 256 and total & (total - 1) == 0
    assert packing.pack_documents(nothing, path).isEmpty()


def test_archives_round_trip_in_any_ranges(spark):
    rng = random.Random(2)
    bodies = [None, "", "tiny", "tiny", *(prose(rng, 300) for _ in range(12))]
    bodies += [bodies[5]] * 6 + ["é" * 500]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://x/{i}\r\n", b, 0) for i, b in enumerate(bodies)], "page_id long, url string, html string, size int")
    files = warc.write_archives(pages)
    last = {b: i for i, b in enumerate(bodies)}
    for split in (1 << 25, 333):
        found = {int(r.record_id): r for r in warc.read_archives(spark, files, split).collect()}
        assert len(found) == len(bodies)
        for i, body in enumerate(bodies):
            raw = (body or "").encode()
            again = len(raw) >= 1000 and last[body] != i
            assert (found[i].record_type, found[i].payload_bytes) == ("revisit" if again else "response", len(raw))
            assert found[i].refers_to == (str(last[body]) if again else None)
            assert again or bytes(found[i].payload) == raw
    assert warc.write_archives(pages.limit(0)) == []


def test_masks_hit_all_windows_with_two_replaced_words():
    for a in range(13):
        for b in range(a):
            assert any(not {a - at, b - at} & set(mask) for mask in decontamination.MASKS for at in range(13 - mask[-1]))


def test_masks_hit_all_texts_with_each_fifth_word_replaced():
    for size in range(5, 21):
        for replaced in combinations(range(size), size // 5):
            assert any(not {word - at for word in replaced} & set(mask) for mask in decontamination.MASKS for at in range(size - mask[-1])), (size, replaced)


@pytest.mark.parametrize("block_words", [1_000_000, 40])
def test_overlaps_survive_replaced_words(spark, block_words):
    rng = random.Random(4)
    items = [(n, prose(rng, 30)) for n in range(6)] + [(6, None), (7, "too short"), (8, prose(rng, 7))]
    changed = items[1][1].split()
    changed[3], changed[9], changed[16], changed[22] = "w x y z".split()
    held = {1: items[0][1], 2: " ".join(changed).upper(), 3: items[8][1].replace(" ", ", "), 4: "", 5: None, 6: "too short", 7: items[2][1][: len(items[2][1]) // 3]}
    docs = spark.createDataFrame([(i, None if t is None else f"{prose(rng, 20)} {t} {prose(rng, 20)}", "x") for i, t in held.items()], "doc_id long, text string, item string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_words for r in decontamination.benchmark_overlaps(docs, benchmark, block_words=block_words).collect()}
    assert found.keys() == {(1, 0), (2, 1), (3, 8)} and found[1, 0] >= 30
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {4, 5, 6, 7}
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).isEmpty()


def test_main_text_of_made_up_pages(spark):
    body = "<h1>A &amp; B</h1><p>First  line\nof <b>text</b>.<br><p>&eacute;t&eacute; &lt;p&gt;</p><div class='ad'>Buy <i>now</i></div><p>Last.</p>"
    want = "A & B\nFirst line of text.\nété <p>\nLast."
    around = "<html><head><title>T</title><script>var a='</p>'</script></head><body><header><p>Site name here</p></header><nav><a>Home</a></nav>{}<aside>More</aside><section id=comments><p>Nice read</p></section><footer>End of page</footer>"
    pages = [around.format(f"<div>Accept all of our many terms now</div><article>{body}</article>"), around.format(f"<div>{body}</div>"), "", None, "<article></article>", "just text"]
    frame = spark.createDataFrame([(n, html, "old") for n, html in enumerate(pages)], "page_id long, html string, text string")
    found = [r.text for r in html_text.extract_main_text(frame, html_text.fit_weights(frame)).orderBy("page_id").collect()]
    assert found == [want, want, "", "", "", "just text"]
    assert html_text.fit_weights(frame.limit(0)) == {}


@pytest.mark.parametrize(
    "page",
    [
        "<body class='home right-sidebar'><article>{}</article></body>",
        "<body><article class='post comments-open'>{}</article></body>",
        "<body><article class='share'>{}</article></body>",
        "<body><div class='content with-sidebar'><article>{}</article></div></body>",
        "<body><div class='sidebar right'><main>{}</main></div></body>",
        "<body><form><article>{}</article></form></body>",
        "<body class='ad'><div class='content with-sidebar'>{}</div></body>",
        "<body><div id='sidebar-layout'>{}</div></body>",
        "<body><main><div class='sidebar-layout'>{}</div></main></body>",
    ],
)
def test_layout_classes_lose_no_article(page):
    body = "<h1>Title</h1><p>One two three.</p>{}<p>Last.</p>"
    furniture = "<div class='share'>Tell all</div><div class='sidebar'>More</div><ol class=comments><article class='comment-body'>Nice</article></ol>"
    assert html_text.main_text(page.format(body.format(furniture)), {}) == "Title\nOne two three.\nLast."


@pytest.mark.parametrize(
    "article, want",
    [
        ("<p title=Don't>Hello there</p><p>It's fine</p><p>end</p>", "Hello there\nIt's fine\nend"),
        ("<p title='a > b' data-x=\"<i>\">One</p><p class=>Two</p>", "One\nTwo"),
        ("<p>One</p><p class='share-price'>Up 3</p><section id='related-work'><p>Two</p></section><div class='share-buttons'>Tell all</div>", "One\nUp 3\nTwo"),
        ("<p>A long enough main text</p></article><div><article class=teaser><p>Read this too</p></article></div><article>", "A long enough main text"),
    ],
)
def test_markup_inside_an_article(article, want):
    assert html_text.main_text(f"<body><p>Beside</p><article>{article}</article></body>", {}) == want


@pytest.mark.parametrize("broken", ["<a b ", "<a b='", '<a b="<', "<script ", "<!", "<a " + "b=c " * 300])
def test_broken_markup_takes_no_longer(broken):
    """A million characters of tags that never end."""
    start = time.process_time()
    html_text.main_text(broken * (1_000_000 // len(broken)), {})
    assert time.process_time() - start < 20


def test_nested_articles_stay_whole_in_tables_of_any_size(spark):
    article = "<main><h1>Title</h1><article><h2>Part</h2><p>Short.</p><ul><li>One</li></ul><p>Two three four five.</p><p>End.</p></article><p>Note.</p></main>"
    pages = [f"<body><p>Beside it</p><div>Terms</div>{article}<p>After</p></body>", "<body><div><h1>Title</h1></div><div><p>Short.</p></div><div><p>Two three four.</p></div></body>"]
    few = spark.createDataFrame([(html,) for html in pages], "html string")
    many = spark.createDataFrame([(html,) for html in pages * 1000], "html string")
    weights = html_text.fit_weights(few)
    assert html_text.fit_weights(many) == pytest.approx(weights)
    for page, want in zip(pages, ["Title Part Short. One Two three four five. End. Note.", "Title Short. Two three four."]):
        assert html_text.main_text(page, weights).split() == want.split()


def test_runs_beside_pattern_matches_are_scored():
    """Made-up keys in paths with a checksum, and very many checksums in one text."""
    key, checksum = "ghp_" + "aB3dE5gH7jK9" * 2, "0123456789abcdef"
    text = f"/srv/{checksum}/{key} token={key} xyz/short"
    found = secrets_scan.pattern_spans(text)
    assert [text[a:b] for a, b in secrets_scan.other_runs(text, found)] == ["/" + key]
    many = " ".join([f"{checksum}-{key[:12]}"] * 20_000)
    start = time.process_time()
    assert len(list(secrets_scan.other_runs(many, secrets_scan.pattern_spans(many)))) == 20_000
    assert time.process_time() - start < 5


def test_quality_on_held_out_documents(spark):
    """Good documents are prose; bad ones shout or repeat a word."""
    rng = random.Random(6)
    bad = [lambda: prose(rng, 60).upper().replace(" ", "!! "), lambda: f"{prose(rng, 1)} " * 60]
    rows = [(n, rng.choice(bad)() if n % 4 == 0 else prose(rng, 60), rng.choice("abc"), None) for n in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None, None, None)], "doc_id long, text string, source string, label string")
    labels = spark.createDataFrame([(n, int(n % 4 != 0)) for n in range(300)] + [(5, None)], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(found) == 601 and sum(found[n] == (n % 4 != 0) for n in range(300, 600)) >= 294
    assert quality.fit_quality(docs, labels.limit(0)) is None
    assert quality.drop_low_quality(docs, labels.limit(0)).count() == 601


def test_each_source_has_a_quality_of_its_own(spark):
    """A third of all documents come from one bad source; 200 others are clean, and some bad ones have no label."""
    rng = random.Random(8)
    rows = [(n, f"src{n % 200}" if n % 3 else "hot" if n % 30 else "unlabelled") for n in range(2400)]
    docs = spark.createDataFrame([(n, prose(rng, 40) if n % 3 else prose(rng, 40).upper(), source) for n, source in rows], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(n, int(n % 3 != 0)) for n, source in rows if n % 2 and source != "unlabelled"], "doc_id long, quality int")
    scores = defaultdict(list)
    for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect():
        scores[rows[r.doc_id][1]].append(r.metadata_score)
    bad = max(scores.pop("hot") + scores.pop("unlabelled"))
    assert bad < 0.5 < min(min(found) for found in scores.values())


def test_inferred_automata_tell_formats_from_words(spark):
    """Credentials are made up: random letters and digits."""
    rng = random.Random(7)
    key = lambda: "".join(rng.choices("ABCDEFGHJKMNPQRSTUVWXYZ0123456789abcdefghijkmnpqrstuvwxyz", k=32))
    rows = [(n, f"{prose(rng, 9)} {'token=' if n < 150 else 'see '}{key()} {''.join(rng.choices(SYLLABLES, k=9))}", "x") for n in range(200)]
    rows += [(200, None, ""), (202, "TOKEN: 'abcdefabcdefabcdef12'", "")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    assert found[200] == [] and found[202] == [("assign", 0, 28), ("hex", 8, 28)]
    assert all([kind for kind, *_ in found[n]] == ["assign"] for n in range(150))
    assert sum(len(found[n]) == 1 and found[n][0][2] - found[n][0][1] == 32 for n in range(150, 200)) >= 48


def test_url_rules_and_split_names(spark):
    urls = ["http://A.example.net/en/1?q#f", "https://x.net", "http://cheappills.test/a", "ftp://citylibrary.test/books", None, "no scheme", "http://org/fr/x", "http://notorg/fr/"]
    pages = spark.createDataFrame([(n, url, None if n else "<p>city library</p>", "x") for n, url in enumerate(urls)], "page_id long, url string, html string, name string")
    found = [tuple(r)[1:5] for r in url_filter.judge_urls(pages, {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}).orderBy("page_id").collect()]
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1] == ("x.net", "", None, "allow") and found[4] == found[5] == ("", "", None, "allow")
    assert [verdict for *_, verdict in found[2:4]] == ["block", "allow"]
    assert [rule for _, _, rule, _ in found[6:]] == ["org/fr/", None]
