"""Sharding, packing, scoring, tokens, quality, fingerprints and page text on small invented rows."""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakeward.llm import piece_tokens
from lakeward.llm.fingerprints import compare_fingerprints, fingerprint_texts, likeness, paragraphs, piece_hashes, update_fingerprint
from lakeward.llm.html_text import extract_text, visible_text
from lakeward.llm.language_model import answered, score_texts
from lakeward.llm.packing import least_padding_boundaries, pack_batches, word_count
from lakeward.llm.piece_tokens import Encoder, PieceVocabulary, decode_tokens, encode_texts
from lakeward.llm.quality import document_quality, judged
from lakeward.llm.sharding import assign_shards

TEXTS = [(1, "The cat sat. The cat ran."), (2, "the CAT sat"), (3, None), (4, ""), (5, "  \n"), (6, "été 日本 😀 a▁b\x00"), (None, "no id"), (2, "the CAT sat")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "x", "y") for k, t in TEXTS], "doc_id long, text string, shard string, bucket string")


def test_shards_are_gapless_even_and_stable(spark, docs):
    placed = assign_shards(spark.range(8_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text")), 7).collect()
    by_shard = Counter(r["shard"] for r in placed)
    assert set(by_shard) == set(range(7)) and max(by_shard.values()) < 1.2 * min(by_shard.values())
    assert all(sorted(r["slot"] for r in placed if r["shard"] == s) == list(range(n)) for s, n in by_shard.items())
    assert all(r["grown_shard"] in (r["shard"], 7) for r in placed)
    again = {r["doc_id"]: r["shard"] for r in assign_shards(spark.createDataFrame([(5, "u"), (77, None)], "doc_id long, text string"), 7).collect()}
    assert again == {r["doc_id"]: r["shard"] for r in placed if r["doc_id"] in again}
    assert assign_shards(docs, 3).count() == len(TEXTS) and assign_shards(docs.limit(0), 3).count() == 0


def test_shards_equal_a_chain_of_jumps_for_each_key(spark):
    steps = [F.xxhash64("doc_id", F.lit(k)).alias(str(k)) for k in range(1, 13)]
    hashes = {r["doc_id"]: r for r in spark.range(400).select(F.col("id").alias("doc_id"), *steps).collect()}

    def shard(key: int, shards: int) -> int:
        at, target, step = 0, 0, 0
        while target < shards:
            at, step = target, step + 1
            target = int((target + 1) / (((hashes[key][str(step)] % 2 ** 64 >> 11) + 1) / 2 ** 53))
        return at

    placed = assign_shards(spark.range(400).select(F.col("id").alias("doc_id"), F.lit("t").alias("text")), 11).collect()
    assert all((r["shard"], r["grown_shard"]) == (shard(r["doc_id"], 11), shard(r["doc_id"], 12)) for r in placed)


def test_boundaries_waste_least_padding():
    histogram = [(1, 5), (2, 1), (3, 9), (7, 2), (8, 4), (20, 1), (21, 3)]
    lengths = [length for length, _ in histogram]
    waste = lambda ends: sum(n * min(e for e in ends if e >= length) for length, n in histogram)
    for buckets in range(1, 9):
        best = min(waste((*ends, 21)) for ends in combinations(lengths[:-1], min(buckets, 7) - 1))
        assert waste(least_padding_boundaries(histogram, buckets)) == best
    assert least_padding_boundaries([], 3) == []


def test_batches_keep_the_budget(spark, docs):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.pmod(F.col("id") * 37, F.lit(90)).alias("words"))
    packed = pack_batches(rows, F.col("words"), ["doc_id"], buckets=4, token_budget=300).collect()
    batches = Counter((r["bucket"], r["batch"]) for r in packed)
    width = {r["bucket"]: r["bucket_length"] for r in packed}
    assert len(packed) == 500 and all(r["n_tokens"] <= r["bucket_length"] for r in packed)
    assert all(n * width[b] <= 300 for (b, _), n in batches.items())
    odd = pack_batches(docs, word_count(F.col("text")), ["doc_id", "text"], token_budget=2)
    assert odd.count() == len(TEXTS) and pack_batches(docs.limit(0), word_count(F.col("text")), ["doc_id"]).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_direct_computation(spark, docs, order):
    found = score_texts(docs, F.col("doc_id") == 1, order=order).collect()
    words = lambda t: [*(t or "").encode().lower().split(), None]
    trained = [words(t) for k, t in TEXTS if k != 1]
    grams = [Counter(tuple(t[at:at + n]) for t in trained for at in range(len(t) - n + 1)) for n in range(1, order + 1)]
    total = sum(grams[0].values())
    new = [(sum(n == 1 for n in c.values()) + 0.5) / (sum(c.values()) + 1) for c in grams]
    expected = []
    for k, text in TEXTS:
        score, base, tokens = 0.0, 0.0, words(text)
        for at, word in enumerate(tokens):
            seen = grams[0][word,]
            chance = (1 - new[0]) * seen / total if seen else new[0]
            for n in range(1, min(at, order - 1) + 1):
                if context := grams[n - 1][tuple(tokens[at - n:at])]:
                    chance = (1 - new[n]) * grams[n][tuple(tokens[at - n:at + 1])] / context + new[n] * chance
            score += math.log10(chance)
            base += math.log10((seen + 0.1) / (total + 0.1 * (len(grams[0]) + 1)))
        expected.append((k or -1, k == 1, len(tokens), sum(grams[0][w,] > 0 for w in tokens), total, round(base, 6), round(score, 6)))
    assert sorted((r["doc_id"] or -1, r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6), round(r["score"], 6)) for r in found) == sorted(expected)
    assert score_texts(docs.limit(0), F.lit(False), order=order).count() == 0


def test_counts_beyond_32_bits_stay_exact():
    keys, most = np.array([5, 9], np.uint64), 2 ** 32 - 1
    requests = pd.DataFrame({"block": [0, 1, 2], "bucket": 0, "keys": [keys.tobytes(), keys[:1].tobytes(), keys[1:].tobytes()],
                             "counts": [np.array(c, np.uint32).tobytes() for c in ([most, 1], [most], [2])]})
    answers = answered(requests, 1)
    counts = [np.frombuffer(c, f"u{w}").tolist() for c, w in zip(answers["counts"], answers["width"]) if w]
    assert counts == [[2 * most, 3], [2 * most], [3]] and answers["total"].max() == 2 * most + 3


def test_tokens_decode_to_the_text(spark, docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    cuts = [encode_texts(docs, model, dropout=d, seed=s) for d, s in ((0.0, 1), (0.5, 1), (0.5, 2))]
    tokens = []
    for cut in cuts:
        rows = decode_tokens(cut, model, name="back").collect()
        assert all(r["back"] == (r["text"] or "") for r in rows)
        tokens.append([r["tokens"] for r in rows if r["doc_id"] == 1][0])
    assert tokens[0] != tokens[1] != tokens[2] and len(tokens[0]) < len(tokens[1])


def test_without_dropout_tokens_are_those_of_the_model(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = SentencePieceProcessor(model_file=model)
    texts = ["The international understanding of things, 12345 times.", "Été à la plage: über 日本語 text!", "unhappiness unhappiness x", "a" * 50]
    rows = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model, dropout=0.0).collect()
    assert {r["doc_id"]: list(r["tokens"]) for r in rows} == {k: own.encode(text) for k, text in enumerate(texts)}


def test_every_occurrence_decides_its_merges(monkeypatch):
    encoder = Encoder(PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), 0.1, 1)
    # Each " a" is one merge, so a tenth of them stay two pieces.
    assert 0.08 < len(encoder.encode(["a" + " a" * 9_999])[0]) / 10_000 - 1 < 0.12
    texts = [f"{k} international understanding 日本 x{'ab' * k}" for k in range(60)]
    together = [tokens.tolist() for tokens in encoder.encode(texts)]
    monkeypatch.setattr(piece_tokens, "SHORT_WORD", 0)
    assert [tokens.tolist() for tokens in encoder.encode(texts)] == together


def test_quality_tells_flawed_texts_and_shrinks_sites(spark):
    rows = [(k, f"good words number {k % 7}" + (" awful" if k % 4 == 0 else ""), f"s{k % 3}", None) for k in range(400)] + [(900, None, None, None), (901, "", "s0", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, section string")
    labels = spark.createDataFrame([(k, k % 4 == 0) for k in range(200)], "doc_id long, toxic boolean")
    found = {r["doc_id"]: r["probability"] for r in document_quality(docs, labels, F.col("site"), F.col("section")).collect()}
    assert len(found) == 402 and all((found[k] > 0.5) == (k % 4 != 0) for k in range(200, 400))
    assert document_quality(docs, labels.limit(0), F.col("site"), F.col("section")).count() == 402
    assert document_quality(docs.limit(0), labels, F.col("site"), F.col("section")).count() == 0


def test_site_rates_equal_direct_posteriors(spark):
    draw = np.random.default_rng(8)
    sizes = {("big", "a"): 300, ("big", "b"): 200, ("poor", "a"): 250, ("few", None): 2, (None, "a"): 40, ("one", "x"): 1}
    means = {"big": 0.9, "poor": 0.2, "few": 0.2, None: 0.7, "one": 0.5}
    rows = [(site, section, float(draw.uniform(means[site] - 0.1, means[site] + 0.1))) for (site, section), n in sizes.items() for _ in range(n)]
    found = judged(spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, site string, section string, evidence double")).collect()
    everyone = [row[2] for row in rows]
    overall = (sum(everyone) + 0.5) / (len(everyone) + 1)

    def weight(groups, priors):
        """Evidence of a prior, from how far the means of groups lie apart beyond what their noise explains."""
        large = [(np.array(g), p) for g, p in zip(groups, priors) if len(g) > 1]
        n = sum(len(g) for g, _ in large)
        between = max(1e-6, sum(len(g) * (g.mean() - p) ** 2 - g.var(ddof=1) for g, p in large) / n)
        return max(1.0, sum(len(g) * p * (1 - p) for g, p in large) / n / between - 1)

    by_site = {site: [e for s, _, e in rows if s == site] for site in means}
    by_section = {key: [e for s, c, e in rows if (s, c) == key] for key in sizes}
    site_weight = weight(by_site.values(), [overall] * len(by_site))
    priors = {site: (sum(e) + site_weight * overall) / (len(e) + site_weight) for site, e in by_site.items()}
    section_weight = weight(by_section.values(), [priors[site] for site, _ in by_section])
    assert len(found) == len(rows)
    for r in found:
        own, site, section = r["evidence"], by_site[r["site"]], by_section[r["site"], r["section"]]
        site_rate = (sum(site) - own + site_weight * overall) / (len(site) - 1 + site_weight)
        section_rate = (sum(section) - own + section_weight * site_rate) / (len(section) - 1 + section_weight)
        odds = section_rate / (1 - section_rate) * own / (1 - own) * (1 - overall) / overall
        assert (r["site_rate"], r["section_rate"], r["probability"]) == pytest.approx((site_rate, section_rate, odds / (1 + odds)), rel=1e-6)
    # Two poor documents say less about their site than 250 do.
    rate = {r["site"]: r["site_rate"] for r in found}
    assert rate["poor"] < rate["few"] < overall


def test_likeness_estimates_the_share_of_common_pieces():
    draw = random.Random(4)
    line_of_words = lambda: " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(5, 9))) for _ in range(12))
    ones, others, shares = [], [], []
    for kept in np.linspace(0, 1, 60):
        lines = [line_of_words() for _ in range(80)]
        changed = [line if draw.random() < kept else line_of_words() for line in lines]
        pieces = [Counter(piece_hashes([line.encode() for line in paragraphs("\n".join(t))])[0].tolist()) for t in (lines, changed)]
        ones.append("\n".join(lines))
        others.append("\n".join(changed))
        shares.append(2 * (pieces[0] & pieces[1]).total() / (pieces[0].total() + pieces[1].total()))
    error = likeness(fingerprint_texts(ones), fingerprint_texts(others)) - shares
    # The lanes tell the number of differing pieces to about a sixth.
    assert abs(error.mean()) < 0.04 and (np.abs(error) <= 4 / 6 * (1 - np.array(shares))).all() and error.std() < 1 / 6


def test_fingerprints_ignore_order_and_follow_edits(spark):
    lines = [f"Paragraph number {k}." for k in range(40)]
    whole, turned, fewer = fingerprint_texts(["\n".join(lines), "\n".join(lines[::-1]), "\n".join(lines[5:])])
    assert whole == turned != fewer
    assert update_fingerprint(fewer, inserted="\n".join(lines[:5])) == whole and update_fingerprint(whole, deleted="\n".join(lines[:5])) == fewer
    assert likeness([whole, whole], [turned, fewer])[0] == 1 and 0.7 < likeness([whole], [fewer])[0] < 1
    rows = spark.createDataFrame([(None, ""), ("a\nb", "b\n\na"), ("a", "c")], "text string, other string")
    assert [r["near_other"] for r in compare_fingerprints(rows, "text", ["other"]).collect()] == [1.0, 1.0, 0.0]


def test_likeness_sees_edits_inside_paragraphs():
    text = " ".join(f"word{k * k}" for k in range(400))
    other = " ".join(f"term{k * 7}" for k in range(400))
    repeated = "one two " * 300
    edited = [t[:len(t) * 3 // 4] + other[:len(t) // 4] for t in (text, repeated)]
    near = likeness(fingerprint_texts([text, repeated, text]), fingerprint_texts([*edited, other]))
    assert 0.6 < near[0] < 0.9 and 0.6 < near[1] < 0.9 and near[2] < 0.2
    assert fingerprint_texts(["a b\nc d"]) != fingerprint_texts(["a b c d"])


def test_likeness_of_very_long_texts():
    draw = random.Random(1)
    one, other = ("\n".join(draw.randbytes(12).hex() for _ in range(100_000)) for _ in range(2))
    assert likeness(fingerprint_texts([one]), fingerprint_texts([other]))[0] < 0.5


def test_page_text_is_laid_out(spark):
    page = ("<title>no</title><h1>Head</h1><p>one <b>two</b><p>three<br>four<ul><li>a<li>b<ol start=3><li>x</ol></ul>"
            "<table><tr><th>Name<th>Sum<tr><td>Al &amp; Bo<td>1</table><div style='display:none'>no</div><script>x<y</script><pre>k\n  l</pre>")
    assert visible_text(page) == "Head\n\none two\n\nthree\nfour\n\n- a\n- b\n  3. x\n\nName     Sum\nAl & Bo  1\n\nk\n  l"
    rows = spark.createDataFrame([(None, "old"), ("", "old"), ("<p>" * 5_000 + "deep", "old"), ("</td><li>x", "old")], "html string, text string")
    assert [r["text"] for r in extract_text(rows).collect()] == ["", "", "deep", "- x"]


def test_head_ends_where_the_content_starts():
    head = "<html><head>\n<meta charset=utf-8><title>T</title><style>p {}</style>\n"
    assert visible_text(head + "<h1>Hello</h1><p>text") == "Hello\n\ntext"
    assert visible_text(head + "plain <b>text</b>") == "plain text"
    assert visible_text(head + "<img src=x>text</head> more") == "text more"
    assert visible_text(head + "</head><body>text") == visible_text(head + "<body>text") == "text"


def test_cells_skip_columns_that_are_taken_from_above():
    page = "<table><tr><th rowspan=2>A<th colspan=2>B<tr><td>b1<td>b2<tr><td>a<td>b3<td>b4</table>"
    assert visible_text(page) == "A  B\n   b1  b2\na  b3  b4"
    assert visible_text("<table><tr><td rowspan=0>x<td>1<tr><td>2<tr><td>3</table>") == "x  1\n   2\n   3"


def test_broken_markup_hides_no_text_and_shows_no_code():
    assert visible_text("<p hidden>" + "<i>" * 70 + "no</p>seen") == "seen"
    assert visible_text("a<script/>alert(1)</script>b<svg><path/><title/></svg>c") == "abc"
    assert visible_text("a<!-- never <p>closed") == "a" and visible_text("5 < 6 & 7 <a href='x") == "5 < 6 & 7"


@pytest.mark.parametrize("part", ["<b></i>", "<div hidden></b>", "<li>", "x <a ", "<!--", "</", "<script>"])
def test_time_grows_with_the_page(part):
    begin = time.process_time()
    visible_text("<i><table><tr><td>" + part * 200_000)
    assert time.process_time() - begin < 40
