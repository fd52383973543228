"""The corpus operators against plain versions, on rows made up for the tests.

The rows hold NULLs, empty and long texts, repeated rows and ids, and columns
whose names clash with those the operators use.
"""

import os
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rentscope.llm import (exact_dedup, line_dedup, mixing, packing, quality, simhash, token_files, url_filter, warc,
                           words)
from rentscope.llm.main_text import main_text, minimum_cut
from rentscope.llm.tokens import WordEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randrange(1, 120))) for _ in range(30)]
    near = [text.replace(" ", "\n", 3) + " extra" for text in base[:10]]
    long = "\n".join(" ".join(rng.choices(words, k=9)) for _ in range(1500))
    return [None, "", " \t\n", "one", "ONE", *base, *base[:8], *near, long, long + "x", long, "É ü 漢字 😀 " * 5]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    rows = [(i, t, ["en", None, "de"][i % 3], ["b", "a", None, "é"][i % 4], 1, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[7], rows[7], (None, "no id", None, None, None, None, None), (9, "same id", "en", "a", 1, "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_row_numbers_do_not_depend_on_how_a_scan_is_cut(spark, docs):
    by_source = docs.groupBy("source").count()
    for table in (docs.select("doc_id", "text"), docs.where("doc_id > 3"), docs.union(docs), by_source):
        source, found = words.numbered(table, "number"), []
        for size in ("128m", "1k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            try:
                found.append({r.number: tuple(r) for r in source.select("*").collect()})
            finally:
                spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert found[0] == found[1] and len(found[0]) == table.count()


def test_text_figures(docs):
    for row in quality.text_figures(docs).collect():
        words, text = WORD.findall(row.text or ""), row.text or ""
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row.figures.n_words == len(words)
        assert row.figures.word_chars == sum(map(len, words))
        assert row.figures.n_repeat_words == len(covered)
        assert row.figures.n_dup_lines == len(lines) - len(set(lines))


def test_cutoffs_need_proof(spark):
    good, bad = "alpha beta gamma delta " + " ".join(f"word{i}" for i in range(60)), " ".join(f"wo{i}###" for i in range(60))
    rows = [(i, bad if i % 5 == 0 else good, "many") for i in range(3000)] + [(5000, bad, "few"), (5001, good, "few")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "CAST(text NOT LIKE '%###%' AS INT) AS quality")
    left = quality.keep_good_documents(docs, labels).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in left} == {"many": 2400, "few": 2}


def test_binomial_bound_is_exact(spark):
    from math import comb
    from pyspark.sql import functions as F
    for k, n, rate in ((0, 50, 0.1), (3, 40, 0.05), (9, 300, 0.02)):
        found = spark.range(1).select(quality.binomial_at_most(
            F.lit(k).cast("long"), F.lit(n).cast("long"), F.lit(rate))).first()[0]
        assert found == pytest.approx(sum(comb(n, j) * rate**j * (1 - rate)**(n - j) for j in range(k + 1)), rel=1e-9)


def test_exact_duplicates(docs, rows, empty):
    groups = Counter(r[1] or "" for r in rows)
    found = exact_dedup.duplicate_groups(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    assert Counter(r.group_size for r in found) == Counter(groups[r[1] or ""] for r in rows)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    largest = {t: max((r[0] for r in rows if (r[1] or "") == t and r[0] is not None), default=None) for t in groups}
    assert {(r.text or ""): r.doc_id for r in left.collect()} == largest
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    found = simhash.near_duplicate_groups(docs).collect()
    bits = {int(r.fingerprint, 16) for r in found}
    root = {b: b for b in bits}

    def top(b):
        while root[b] != b:
            b = root[b]
        return b

    for a, b in combinations(bits, 2):
        if (a ^ b).bit_count() <= 2:
            root[top(a)] = top(b)
    smallest = {}
    for r in found:
        group = top(int(r.fingerprint, 16))
        smallest[group] = min(smallest.get(group, 1 << 60), 1 << 60 if r.doc_id is None else r.doc_id)
    assert all((1 << 60 if r.component_id is None else r.component_id) == smallest[top(int(r.fingerprint, 16))]
               for r in found)
    assert simhash.drop_near_duplicates(docs).count() == len(smallest)
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_many_close_fingerprints_are_one_group(spark):
    rng = random.Random(2)
    bits = {rng.getrandbits(63)}
    while len(bits) < 500:
        bits.add(rng.choice(sorted(bits)) ^ (1 << rng.randrange(20)))
    from rentscope.operators.components import connected_components
    links = simhash.near_links(spark.createDataFrame([(b,) for b in bits], "fingerprint long"))
    found = connected_components(links, "a", "b").collect()
    assert len(found) == 500 and {r.component for r in found} == {min(bits)}


def test_mix_meets_targets(docs, rows, empty):
    plan = mixing.mix_plan(docs).collect()
    assert len(plan) == len(rows) and all(r.taken <= 3 * r["size"] for r in plan)
    taken = Counter()
    for r in plan:
        taken[r.source_size, r.target] += r.taken
    assert len(taken) == 4
    assert all(abs(words - target) <= 3 * mixing.BLOCK_WORDS for (_, target), words in taken.items())
    assert sorted(map(tuple, plan), key=str) == sorted(map(tuple, mixing.mix_plan(docs).collect()), key=str)
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(WORD.findall(r.text)) for r in mixed) == sum(taken.values())
    per_document = Counter()
    for row in mixed:
        per_document[row.doc_id] += len(WORD.findall(row.text))
    planned = Counter()
    for row in plan:
        planned[row.doc_id] += row.taken
    assert per_document == +planned and mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_plan(empty).count() == 0


def test_quotas_go_to_the_highest_quotients(spark):
    from pyspark.sql import functions as F
    weights = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0, "e": 7.5}
    cells = spark.createDataFrame([(k, v, 17) for k, v in weights.items()], "name string, weight double, seats long")
    quotients = sorted(((v / (2 * j + 1), k) for k, v in weights.items() for j in range(17)), reverse=True)[:17]
    found = mixing.apportion(cells, F.lit(1), "weight", "seats", [F.col("name")]).collect()
    assert {r.name: r.quota for r in found} == {k: Counter(q[1] for q in quotients)[k] for k in weights}


def test_token_ids_equal_the_library_on_awkward_words():
    """Made-up words of all Latin letters, marks, punctuation and blanks."""
    encoder, rng = WordEncoder(open(VOCABULARY, encoding="utf-8").read()), random.Random(1)
    letters = [chr(code) for code in range(0x41, 0x250) if chr(code).isalpha()]
    others = [*map(chr, range(0x21, 0x41)), *map(chr, range(0x300, 0x310)), *"`{|}~’…«»¿ºªµ漢😀", " ", "\u00a0", "\t"]
    texts = letters + [letter + "," for letter in letters] + ["\u0130.", "TAR\u0130H\u0130,"]
    texts += ["".join(rng.choice(rng.choice((letters, letters, others))) for _ in range(8)) for _ in range(20_000)]
    found = encoder.encode(pa.array(texts)).to_pylist()
    assert found == [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_token_files_hold_every_text(spark, docs, rows, empty, tmp_path):
    encoder = WordEncoder(open(VOCABULARY, encoding="utf-8").read())
    token_files.write_token_files(docs, str(tmp_path / "ids"), VOCABULARY, 1)
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    expected = Counter((r[0], encoder.whole(r[1] or "") + b"\1\0\0\0") for r in rows)
    assert Counter((r.doc_id, np.array(r.ids, "<u4").tobytes()) for r in found) == expected
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found]).tolist()][:-1]
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    token_files.write_token_files(empty, str(tmp_path / "none"), VOCABULARY, 1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_is_whole_and_tight(docs, empty):
    found = packing.packed_documents(docs, VOCABULARY, 1, with_ids=True).collect()
    sequences = {}
    for r in found:
        assert len(r.ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        assert [at for at, _ in held] == [0, *np.cumsum([n for _, n in held]).tolist()][:-1]
        assert sum(n for _, n in held) <= packing.CAPACITY
    assert len(sequences) <= -(-sum(r.length for r in found) // packing.CAPACITY) + 1
    assert packing.packed_documents(empty, VOCABULARY, 1).count() == 0


def test_plan_uses_each_length_as_often_as_it_occurs():
    rng = random.Random(4)
    for capacity in (8, 100, 4096):
        histogram = Counter(min(capacity, int(rng.expovariate(3 / capacity)) + 1) for _ in range(3000))
        plan, used = packing.plan_sequences(histogram, capacity), Counter()
        for times, held in plan:
            assert times > 0 and sum(length * copies for length, copies in held) <= capacity
            for length, copies in held:
                used[length] += times * copies
        assert used == histogram


def test_repeated_lines_equal_brute_force(docs):
    source = line_dedup.numbered(docs.select("text"), "row")
    lines = [(r.row, i, frozenset(line.encode().split())) for r in sorted(source.collect(), key=lambda r: r.row)
             for i, line in enumerate((r.text or "").split("\n"))]
    lines, expected = [x for x in lines if x[2]], set()
    for n, (row, place, words) in enumerate(lines):
        if any(len(words & other) >= 0.8 * len(words | other) for _, _, other in lines[:n]):
            expected.add((row, place))
    assert {(r.row, r.place) for r in line_dedup.repeated_lines(source).collect()} == expected


def test_lines_sharing_a_word_are_paired_by_length(monkeypatch):
    rng = np.random.default_rng(3)
    word, size = np.sort(rng.zipf(1.5, 3000) % 50 - 25), rng.integers(4, 60, 3000)
    key = np.sort(word << 32 | size)
    word, size, settled = key >> 32, key & 0xFFFFFFFF, rng.random(3000) < 0.5
    monkeypatch.setattr(line_dedup, "ENTRIES", 64)
    monkeypatch.setattr(line_dedup, "PAIRS", 100)
    rows = pa.RecordBatch.from_pydict({"key": key, "settled": settled})
    found, groups = Counter(), list(line_dedup.whole_words(rows.slice(at, 70) for at in range(0, 3000, 70)))
    assert np.array_equal(np.concatenate([group["key"] for group in groups]), key) and len(groups) > 5
    done = 0
    for group in groups:
        words, sizes = group["key"] >> 32, group["key"] & 0xFFFFFFFF
        for a, b in line_dedup.fitting_pairs(words, sizes, group["settled"], 0.8):
            found.update(zip((a + done).tolist(), (b + done).tolist()))
        done += len(words)
    a, b = np.triu_indices(3000, 1)
    fits = (word[a] == word[b]) & (size[a] >= 0.8 * size[b] - 1e-9) & ~(settled[a] & settled[b])
    assert found == Counter(zip(a[fits].tolist(), b[fits].tolist()))


def test_only_texts_with_lines_to_compare_are_read_again(spark, monkeypatch):
    docs, wanted = spark.range(1000).selectExpr("id AS row", "'a' AS text"), [0, 63, 64, 700, 999]
    named = spark.createDataFrame([(row,) for row in wanted], "row long")
    assert sorted(r.row for r in line_dedup.marked_texts(docs, named).collect()) == wanted
    monkeypatch.setattr(line_dedup, "MARKS", 2)
    assert set(wanted) < {r.row for r in line_dedup.marked_texts(docs, named).collect()}


PAGE = """<html><body class="has-sidebar"><header class="top"><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<script>var a = "<p>no</p>"</script><div class="wrapper with-sidebar"><div class="entry-content"><h2>A &amp; B</h2>
<p>The first   paragraph of a made-up story, with <a href="x">a link</a> in it and some more words.<p>Short one.
<div class="advert">Buy this product now, the very best offer of the entire year for all your family.</div>
<p>The last paragraph of the story, which goes on for some more words until it ends.</div>
<section class="comments"><article class="comment"><p>What a very good story this is, I want to say in many words.
</article></section></div><form>Subscribe</form><footer>&copy; Us</footer></body></html>"""


@pytest.mark.parametrize("part", ["<a ", "<div>x", "<article>y", "<header>z", "<button ", "<!-- >", '<a "', "<", "<svg>"])
def test_awkward_pages_are_read_in_one_go(part):
    """A made-up megabyte of tags that never end takes seconds, not hours."""
    began = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    main_text("<div>" * 100_000 + (part + "</p>") * 50_000)
    assert time.process_time() - began < 20


def test_main_text():
    assert main_text(PAGE) == (
        "A & B\nThe first paragraph of a made-up story, with a link in it and some more words.\nShort one.\n"
        "The last paragraph of the story, which goes on for some more words until it ends.")
    assert main_text(None) == main_text("") == main_text("<!-- open") == ""
    assert main_text("<p>" * 3000 + "plain text that is left open") == "plain text that is left open"


def test_skipped_elements_end_where_they_end():
    # Made-up pages; "no" stands in what is skipped.
    first, last = "The first paragraph of a made-up story.", "The last paragraph of the same story."
    for between in ('<svg class="icon"/>', "<svg><svg>no</svg>no</svg>", "<svg>", "<button>", "<select>", "</button>",
                    "<button-bar></button-bar>", "<title-x></title-x>", "<button title='a>b'>no</button>",
                    "<svg/><svg><title/><path/>no</svg>", "<select><option>no<option>no</select>",
                    "<button><script>'</button>'</script>no</button>"):
        for end in ("", "<svg>no</svg><button>no</button><select>no</select>", "<svg class='cut off"):
            page = f"<article><p>{first}</p>{between}<p>{last}</p>{end}"
            assert main_text(page) == f"{first}\n{last}", page
    assert main_text("<svg><button><select>" * 50_000 + f"<p>{first}") == first


def test_minimum_cut_has_the_least_cost():
    rng = random.Random(8)
    for _ in range(200):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 1.5)) for a, b in combinations(range(n), 2) if rng.random() < 0.5]

        def cost(labels):
            return (sum(abs(s) for s, x in zip(scores, labels) if (s > 0) != x)
                    + sum(c for a, b, c in edges if labels[a] != labels[b]))

        least = min(cost([bits >> i & 1 == 1 for i in range(n)]) for bits in range(2**n))
        assert cost(minimum_cut(scores, edges)) == pytest.approx(least)


def test_url_rules_equal_a_scan_of_the_rules(spark):
    rng = random.Random(6)
    hosts = ["net", "example.net", "a.example.net", "org", "b.org", "com"]
    rules = [(rng.choice(hosts), rng.choice(["/", "/en/", "/e", ""]), rng.choice(["block", "allow"])) for _ in range(12)]
    urls = [f"http://{rng.choice(['', 'www.', 'X.'])}{rng.choice(hosts)}{rng.choice(['', '/', '/en/x?q=/', '/eo#a'])}"
            for _ in range(200)] + [None, "", "no scheme/en/", "http://", "x://y://net/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    for row in url_filter.judge_urls(pages, listed).collect():
        _, known, rest = (row.url or "").partition("://")
        host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", rest if known else "").groups()
        host = host.lower()
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"), default=None)
        assert row.url_rule.rule == (best and best[0] + best[1])
        assert row.url_rule.verdict == (best[2] if best else "allow")


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""),
             (4, "http://d", ""), (None, "http://e", "x" * 3_000_000), (5, "http://f", "Content-Length: 9\r\n\r\n")]
    path = str(tmp_path / "pages.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(path)
    folder = f"file://{tmp_path}/archives"
    index = warc.write_bundles(spark.read.parquet(path), folder, "2026-01-01T00:00:00Z")
    found = warc.read_records(index, folder).collect()
    assert Counter((r.page_id, r.payload_bytes) for r in found) == Counter(
        (p[0], len((p[2] or "").encode())) for p in pages)
    stored = {r.payload_digest: bytes(r.payload) for r in found if r.record_type == "response"}
    assert set(stored.values()) == {(p[2] or "").encode() for p in pages}
    assert Counter(r.refers_to for r in found if r.record_type == "revisit") == {2: 1, 4: 2}
    assert warc.read_records(index.where("page_id = 5"), folder).first().url == "http://f"
