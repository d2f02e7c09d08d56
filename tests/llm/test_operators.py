"""The training-data operators against plain Python versions, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each
from shopstream.llm import (contamination, html_text, language_model, mixture, near_duplicates, quality,
                            repeated_lines, substrings, token_files, vector_search)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, stamp string, copies string"


def made_up_rows():
    """Texts with exact and near copies, shared passages and repeated lines, and odd rows."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ba", "Ko", "lü", "mi.", "ra") for b in ("n", "st", "é", "ng,", "x7", "o")]

    def text(n):
        return " ".join(rng.choice(words) + ("\n" if rng.random() < 0.1 else "") for _ in range(n))

    texts = [text(rng.randint(1, 160)) for _ in range(24)]
    passage = text(60)
    for i in range(8):
        parts = texts[i].split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts += [texts[i], " ".join(parts), text(9) + " " + passage + " " + text(9)]
    texts += [None, "", " \n\t ", "one", "one", "ONE", "a a a a a a\na a\na a\na a\na a\na a", "x" * 5000, "　wide  space  ", text(4000)]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["src1", "src4", None]), 1, "own", "column") for i, t in enumerate(texts)]
    return [*rows, (None, texts[0], "en", "src1", 1, "own", "column")]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def classes_by_pairs(rows, size, percent):
    sets, label = {}, {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
        label[i] = i
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                a, b = sorted((label[i], label[j]))
                label = {k: a if v == b else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("block", [4096, 3])
def test_near_duplicates_equal_all_pairs(docs, rows, block):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, block=block).collect()}
    assert got == classes_by_pairs([(r[0], r[1]) for r in rows if r[0] is not None], 5, 75)


def test_near_copies_of_one_text_are_not_compared_in_pairs(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    # made up: each copy has six changed words of its own, so it links with the first text but with no other copy
    texts = [words] + [[f"c{i}x{k}" if k in at else w for k, w in enumerate(words)] for i in range(1, 300) for at in [rng.sample(range(300), 6)]]
    compared, links = [], near_duplicates.region_links

    def counted(regions, percent):
        compared.append(regions.count())
        return links(regions, percent)

    monkeypatch.setattr(near_duplicates, "region_links", counted)
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id bigint, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs, block=20).collect()} == {0}
    assert compared[0] <= 2 * len(texts)


def test_substrings_equal_all_windows(docs, rows):
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substrings.remove_substrings(docs, 50).where("doc_id is not null").collect()}
    words = {r[0]: (r[1] or "").encode().split() for r in rows if r[0] is not None}
    first, want = {}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    for i, found in words.items():
        gone = {p for k in range(len(found) - 49) if first[tuple(found[k:k + 50])] < i for p in range(k, k + 50)}
        want[i] = (b" ".join(w for p, w in enumerate(found) if p not in gone).decode(), len(found), len(gone))
    assert got == want
    assert sum(x[2] for x in want.values()) > 0


def test_repeated_lines_equal_all_windows(docs, rows):
    got = {r.doc_id: (r.text, r.n_removed) for r in repeated_lines.remove_repeated_lines(docs).where("doc_id is not null").collect()}
    first, want = {}, {}
    for i, text, *_ in rows[:-1]:
        lines = text.split("\n") if text is not None else []
        gone = set()
        for k in range(len(lines) - 2):
            start = first.setdefault(tuple(lines[k:k + 3]), (i, k))
            if start[0] != i or k >= start[1] + 3:
                gone |= {k, k + 1, k + 2}
        want[i] = (None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    assert got == want


def test_token_files_round_trip(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, at = Tokenizer.from_file(path), 0
    got = sorted(map(tuple, token_files.token_digest(docs, path).where("doc_id is not null").collect()))
    at = len(tokenizer.encode(rows[-1][1], add_special_tokens=False).ids) + 1  # the null id comes first
    for row, (i, text, *_) in zip(got, rows[:-1], strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert row == (i, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_marks_of_a_text_end_are_one_token():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    # made up: texts that hold the tokenizer's own mark
    texts = ["one <|endoftext|> two", "wo<|endoftext|>rd", "a  <|endoftext|>\n\n b <|endoftext|>", "<|endoftext|><|endoftext|> c", "plain text"]
    got = [x.tolist() for x in token_files.encode_column(pa.array(texts), path)]
    assert got == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
    assert [x.count(tokenizer.token_to_id("<|endoftext|>")) for x in got] == [1, 1, 2, 2, 0]


def test_kept_pieces_take_little_memory():
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = pa.array([" ".join(f"w{i}" for i in range(k, k + 5000)) for k in range(0, 50_000, 5000)])
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0]
    first = encoder.column(texts)
    kept = tracemalloc.get_traced_memory()[0] - before - sum(x.nbytes for x in first)
    tracemalloc.stop()
    assert kept < 100 * 50_000
    assert all((a == b).all() for a, b in zip(first, encoder.column(texts), strict=True))


def test_huffman_codes_are_limited_and_decode():
    rng = np.random.default_rng(1)
    counts = np.r_[0, 2 ** np.arange(40, dtype=np.int64), 0]  # an unlimited code would need 39 bits
    lengths = token_files.code_lengths(counts)
    assert lengths.max() == token_files.LONGEST_CODE and (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
    for symbols in (np.array([7]), rng.integers(1, 41, 5000)):
        bits, marks = token_files.pack(symbols, token_files.canonical_codes(lengths), lengths)
        assert (token_files.unpack(bits.tobytes(), marks, len(symbols), token_files.decode_table(lengths)) == symbols).all()


def test_language_model_scores_counts_exactly_and_beats_them(docs, rows):
    got = {r.doc_id: r for r in language_model.score_texts(docs).where("doc_id is not null").collect()}
    words = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in rows}
    counts = Counter(w for i, found in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in found)
    total, kinds = sum(counts.values()), len(counts)
    for i, row in got.items():
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words[i]), sum(counts[w] > 0 for w in words[i]), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words[i]), rel_tol=1e-9)
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


def test_language_model_probabilities_sum_to_one():
    cube = np.random.default_rng(0).integers(0, 3, (language_model.CLASSES,) * 3)
    chances = language_model.train(cube, steps=3).reshape(-1, language_model.CLASSES)
    assert np.allclose((10 ** chances.astype(float)).sum(1), 1, atol=1e-4)


def test_contamination_equals_all_windows(spark, docs, rows):
    pattern, lower = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), str.maketrans(contamination.UPPER, contamination.LOWER)
    items = [(1, rows[3][1]), (2, "one"), (3, None), (4, "?!"), (10, rows[5][1])]
    windows = {}
    for item, text in items:
        found = pattern.findall((text or "").translate(lower))
        for k in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[k:k + 10]), set()).add(item)
    want = []
    for i, text, *_ in rows:
        found, hit, seen = pattern.findall((text or "").translate(lower)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if tuple(found[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    seen |= windows[tuple(found[k:k + size])]
        want.append((i, len(found), len(hit), sorted(seen)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in contamination.contamination(docs, benchmark).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_good_documents_are_kept_and_marked_ones_rejected(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    # made up: every fifth text has an insult, which no good text has
    texts = [" ".join(rng.choices(words, k=60) + (["youfool"] if i % 5 == 0 else [])) for i in range(1500)]
    docs = spark.createDataFrame([*enumerate(texts), (5000, None), (5001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(0, 1500, 2)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in quality.resample(docs, labels).collect()}
    clean = {i for i in range(1500) if i % 5} | {5000, 5001}
    assert len(clean - kept) <= 0.02 * len(clean) and len(kept - clean) <= 0.05 * 300


def test_long_clean_documents_are_kept(spark):
    rng = random.Random(6)
    words, insults = [f"w{i}" for i in range(300)], ["youfool", "youoaf", "youtwit", "youdolt"]
    # made up: every fifth text has insults; the long text has none, but so many words that some share the first bits of an insult's hash
    texts = [" ".join(rng.choices(words, k=60) + (insults if i % 5 == 0 else [])) for i in range(1500)]
    docs = spark.createDataFrame([*enumerate(texts), (5000, " ".join(f"x{i}" for i in range(600_000)))], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(1500)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in quality.resample(docs, labels).select("doc_id").collect()}
    assert 5000 in kept and not any(i in kept for i in range(0, 1500, 5))


def test_mixture_gives_short_children_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 10), ("a", "y", "1", 1000), ("b", "x", "1", 1000), ("b", None, "1", 1000)],
                                   "domain string, lang string, source string, tokens bigint")
    got = {(r.domain, r.lang): round(r.budget, 6) for r in mixture.budgets(leaves, 400 / 3010, 1, {}).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 100, ("b", None): 100}


def test_mixture_takes_a_prefix_of_each_leaf(docs, rows):
    whole = mixture.mix(docs.withColumn("domain", mixture.domain()), share=1.0, epochs=1)
    assert whole.count() == len(rows)
    part = mixture.mix(docs.withColumn("domain", mixture.domain()), share=0.5, epochs=1)
    tokens = sum(len((r.text or "").split()) * r.copies for r in part.collect())
    assert 0 < tokens <= 0.5 * sum(len((r[1] or "").split()) for r in rows)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(0, 0.3, (250, 6)), 1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = sorted(map(tuple, vector_search.search(table, table.where("vec_id % 100 = 0")).collect()))
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int)
    want = []
    for q in (0, 100, 200):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(250), -scores)) if i != q][:10]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == want


def test_main_text_of_pages():
    article = "<body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p><b>Four<script>x='</p>'</script></article><footer>end</footer>"
    assert html_text.main_text(article) == "A & B\nOne two three\nFour"
    long = "This is the text of a page that has no article and it is long enough to be told by the words that are in it."
    page = f"<div class='menu'>Home</div><div><p>{long}</p><p>Short.</p></div><p><a href='x'>{long}</a></p><div id='comments'>{long}</div>"
    assert html_text.main_text(page) == f"{long}\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""


def test_link_lists_in_an_article_are_not_text():
    long = "Some words that are long enough for a block of text " * 3
    links = "".join(f"<li><a href='/{i}'>Another page {i}</a></li>" for i in range(4))
    page = f"<article><h1>Title</h1><p>{long}</p><p>Short.</p><ul>{links}<li>More</li>{links}</ul></article>"
    assert html_text.main_text(page) == f"Title\n{long.strip()}\nShort."


@pytest.mark.parametrize("around", ["<form id='aspnetForm'>", "<div class='has-sidebar'>", "<div class='layout with-header'>", "<div class='sidebar'>"])
def test_article_inside_layout_is_kept(around):
    page = f"<body>{around}<nav>Home</nav><article><header class='entry-header'><h1>Title</h1></header><p>Words.</p></article>"
    assert html_text.main_text(page) == "Title\nWords."


def test_page_in_one_form_is_kept():
    long = "This is the text of a page that has no article and it is long enough to be told by the words that are in it."
    assert html_text.main_text(f"<body><form><div><p>{long}</p></div></form>") == long


def test_one_row_of_repeated_documents_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "other words"), (3, "other words")], "doc_id bigint, text string")
    assert sorted(map(tuple, keep_one_of_each(spark, docs, "").collect())) == [(1, text), (3, "other words")]


def test_empty_tables_give_empty_results(spark, none):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    for result in (near_duplicates.near_duplicates(none), substrings.remove_substrings(none), repeated_lines.remove_repeated_lines(none),
                   contamination.contamination(none, benchmark), quality.resample(none, labels), token_files.token_digest(none, path),
                   language_model.score_texts(none), vector_search.search(vectors, vectors),
                   mixture.mix(none.withColumn("domain", F.lit("web")))):
        assert result.collect() == []


def test_digest_of_nothing_kept(docs):
    empty = substrings.remove_substrings(docs.where("text is null")).select(F.sha2("text", 256)).first()[0]
    assert empty == hashlib.sha256(b"").hexdigest()


def test_documents_that_quote_the_same_passages_are_not_compared_in_pairs(spark, monkeypatch):
    compared, links = [], near_duplicates.region_links

    def counted(regions, percent):
        compared.append(regions.count())
        return links(regions, percent)

    monkeypatch.setattr(near_duplicates, "region_links", counted)
    for count in (150, 300, 600):
        # made up: each text puts together four passages that others quote, too, and every tenth is like the one before
        rng = random.Random(count)
        passages = [" ".join(f"p{i}w{k}" for k in range(40)) for i in range(count // 3)]
        texts = [" ".join(rng.sample(passages, 4)) for _ in range(count)]
        texts = [texts[i - 1] + " end" if i % 10 == 9 else x for i, x in enumerate(texts)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, block=20).collect()}
        if count == 150:
            assert got == classes_by_pairs(list(enumerate(texts)), 5, 75)
        assert all(got[i][1] == got[i - 1][1] for i in range(9, count, 10))
    assert compared[2] < 2.5 * compared[1] < 6 * compared[0] and compared[2] < 20 * 600
