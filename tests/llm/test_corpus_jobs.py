"""Corpus jobs against brute-force versions on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import json
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from farebox.llm import decontamination, fingerprints, language_model, line_dedup, mixing, quality, repeated_spans, similarity, token_files, warc
from farebox.llm.components import components
from tests.conftest import assert_matches_sql

WORDS = [f"{a}{b}" for a in ("lo", "ra", "Té", "mi", "su", "ku") for b in ("na", "pel", "dor", "ß", "x", "ven", "tis")]
SCHEMA = "doc_id long, text string, id string, size int"


def texts() -> list[tuple]:
    """Made-up texts: long, short, empty, null, equal, nearly equal, with white space of all kinds, and with shared lines."""
    rng = random.Random(5)
    prose = [" ".join(rng.choices(WORDS, k=n)) for n in (3, 40, 80, 300, 2000)]
    shared = "This line stands in many of the made-up documents of this test."
    near = prose[3].split(" ")
    near[150] = "changed"
    odd = ["", None, " ", "\n\n", "a  b\t c \n d", "x", "na " * 200, prose[3], prose[3], " ".join(near), "é" * 300]
    lined = [f"{p}\n  {shared.upper()}\n{p[:50]}" for p in (prose[1], prose[2], "", "q", "r", "s")]
    return [(3 * i - 4, t, "clash", i) for i, t in enumerate([*prose, *odd, *lined])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("shares", [1, 50, line_dedup.SHARES])
def test_line_dedup_matches_sql(spark, small, odd, monkeypatch, shares):
    monkeypatch.setattr(line_dedup, "SHARES", shares)
    for folder in (small, odd):
        assert_matches_sql(line_dedup.line_dedup_report(spark, folder), folder, line_dedup.LINE_DEDUP_SQL)


def test_shared_lines_stay_in_the_last_document_only(docs, empty):
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [kept[i].n_dropped for i in sorted(kept)][-6:] == [1, 1, 1, 1, 1, 0]
    assert len(kept) == len(texts()) and line_dedup.drop_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("common", [repeated_spans.COMMON, 1, 3])
def test_repeated_spans_match_brute_force(docs, empty, monkeypatch, common):
    monkeypatch.setattr(repeated_spans, "COMMON", common)
    monkeypatch.setattr(repeated_spans, "TOGETHER", 1000)
    seen, expected = set(), {}
    for doc_id, text, *_ in texts():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if (part := data[i : i + 100]) in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(part)
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        expected[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs)
    rows = repeated_spans.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows} == expected
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_runs_of_a_common_lead_are_spread(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "TOGETHER", 1000)
    monkeypatch.setattr(repeated_spans, "COMMON", 50, raising=False)
    rng = random.Random(8)
    line = "This made-up line of sixty bytes stands between other texts."
    docs = spark.createDataFrame([(i, f"{rng.randbytes(150).hex()}{line}{rng.randbytes(150).hex()}") for i in range(400)], "doc_id long, text string")
    crowded = spark.sparkContext.accumulator(0)

    def count_groups(frames):
        for frame in frames:
            groups = frame.groupby("lead").size()
            crowded.add(int(groups[groups > 50].sum()))
        yield from ()

    monkeypatch.setattr(repeated_spans, "match_sorted", count_groups)
    assert repeated_spans.repeated_spans(docs).count() == 0
    assert crowded.value == 0


def test_multikey_sort_orders_rows():
    words = np.random.default_rng(1).integers(0, 3, (500, 4)).astype(np.uint64)
    order, same = repeated_spans.multikey_sort(words)
    rows = [tuple(r) for r in words[order]]
    assert rows == sorted(rows) and same.tolist() == [False, *(a == b for a, b in zip(rows, rows[1:]))]


def test_similar_documents_match_brute_force(docs, empty):
    sets = {}
    for doc_id, text, *_ in texts():
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    alike = {i: {j for j in sets if i != j and (sets[i] == sets[j] or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))} for i in sets}
    rows = {r.doc_id: r for r in similarity.similar_documents(docs).collect()}
    assert {i: r.n_links for i, r in rows.items()} == {i: len(a) for i, a in alike.items()}
    assert all(r.class_id == min({i} | alike[i]) for i, r in rows.items())
    assert similarity.similar_documents(empty).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_token_files_hold_the_tokenizers_ids(spark, docs, empty):
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    start = 0
    rows = token_files.encode_corpus(spark, docs).orderBy("doc_id").collect()
    for row, (doc_id, text, *_) in zip(rows, texts(), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.encode_corpus(spark, empty).count() == 0


def test_pieces_get_the_tokenizers_ids():
    # Made-up strings of white space, marks, letters and a special token in odd places.
    parts = [*" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000aZ9.,'_", "'s", "é", "×", "½", "\u0301", "Ж", "中", "ひ", "क", "ि", "”", "😀", "<|endoftext|>", "|>", " the", "  "]
    rng = random.Random(5)
    made = ["", *("".join(rng.choices(parts, k=rng.choice([1, 3, 20, 60]))) for _ in range(5000))]
    with open(token_files.default_tokenizer(), encoding="utf-8") as f:
        plain = json.load(f)
    prefixed = plain | {"pre_tokenizer": plain["pre_tokenizer"] | {"add_prefix_space": True}}
    for tokenizer in plain, prefixed:
        expected = Tokenizer.from_str(json.dumps(tokenizer)).encode_batch(made, add_special_tokens=False)
        encoder = token_files.PieceEncoder(json.dumps(tokenizer))
        assert encoder.encode(made, 7).to_pylist() == [[*code.ids, 7] for code in expected]
        assert all(encoder.encode([text], 7).to_pylist() == [[*code.ids, 7]] for text, code in zip(made[:300], expected))


def test_known_words_are_not_encoded_again():
    with open(token_files.default_tokenizer(), encoding="utf-8") as f:
        encoder = token_files.PieceEncoder(f.read())
    encoder.encode(["The harbour was quiet, the crew asleep.\n\nThe  tide turned."], 0)
    text = "The crew turned, the harbour asleep.\n\nThe  tide was quiet."
    expected = [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0]
    encoder.tokenizer = None
    assert encoder.encode([text], 0).to_pylist() == [expected]


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>page</p>" * 20, "<p>page</p>" * 20, "short", "short", None, "", "é" * 80]  # made-up pages
    pages = spark.createDataFrame([(i, f"http://example.com/a b{i}" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    assert warc.write_warc(warc.archive_records(pages), f"file://{tmp_path}/a")[0] == len(html)
    rows = {r.record_id: r for r in warc.read_warc(spark, f"file://{tmp_path}/a").collect()}
    for i, h in enumerate(html):
        row, data = rows[f"urn:page:{i}"], (h or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "urn:page:0") if i == 1 else ("response", None))
        assert row.payload is None if i == 1 else bytes(row.payload) == data


def test_damaged_records_are_refused():
    record = warc.record_bytes("urn:a", "response", None, None, hashlib.sha256(b"text").hexdigest(), b"text")
    assert warc.parse_record(record, "x")[7] == b"text"
    for damaged in (record[:-5] + record[-4:], record.replace(b"WARC/1.1", b"WORK/1.1"), record.replace(b"text\r\n\r\n", b"tent\r\n\r\n")):  # deliberately corrupted
        with pytest.raises(ValueError):
            warc.parse_record(damaged, "x")


def test_mix_reaches_targets(spark):
    docs = spark.createDataFrame([(i, ["a", "b", None][i % 3], 10 + i % 7) for i in range(900)], "id long, source string, size long")
    rows = mixing.mix(docs.select("id", F.array("source").alias("members"), "size")).collect()
    sums = {s: sum(r.size for r in rows if r.members == [s]) for s in ("a", "b", None)}
    for source, target in mixing.targets(sums).items():
        assert abs(sum(r.taken for r in rows if r.members == [source]) - target) <= 17
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)


def test_mixing_report_matches_the_targets_of_whole_texts(spark, small, odd):
    for folder in (small, odd):
        texts = [(r.doc_id, r.source, len((r.text or "").encode().split())) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        sums: dict = {}
        for _, source, size in texts:
            sums[source] = sums.get(source, 0) + size
        goals, rows = mixing.targets(sums), mixing.mixing_report(spark, folder).collect()
        assert sorted((r.doc_id, r["size"], r.source_size, r.target) for r in rows) == sorted((i, n, sums[s], goals[s]) for i, s, n in texts)
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)


def test_flow_uses_shared_documents_where_they_save_repeats():
    # Set 0 belongs to both quotas, set 1 to the second alone: no words need a repeat.
    assert mixing.route([10, 10], [[0, 1], [1]], [10, 10]) == [10, 10]
    assert mixing.route([10, 10], [[0], [1]], [15, 30]) == [15, 20]


def test_word_scores_match_brute_force(docs):
    rows = language_model.score_texts(docs.withColumn("train", F.col("doc_id") % 2 == 0)).collect()
    split = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in texts()}
    counts: dict = {}
    for i, words in split.items():
        for word in words if i % 2 == 0 else ():
            counts[word] = counts.get(word, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for row in rows:
        words = split[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert row.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (n + v + 1)) for w in words))
        assert row.score <= 0
    assert len(rows) == len(split)


def test_filter_has_room_for_every_bigram():
    keys = np.random.default_rng(4).integers(0, 2**64, 700_000, dtype=np.uint64)
    known, unseen = keys[:600_000], keys[600_000:]
    counts = np.arange(len(known)) % 7 + 1
    frame = pd.DataFrame({"shard": [0], "keys": [language_model.packed(known)], "counts": [counts.astype("<u4").tobytes()]})
    model = language_model.CountFilter(1, 1, 0, {0: language_model.build_filter(frame)["marks"][0]})
    levels = model.levels(known)
    assert (levels >= np.log2(counts).astype(int) + 1).all() and (levels > np.log2(counts).astype(int) + 1).mean() < 0.02
    assert (model.levels(unseen) > 0).mean() < 0.02


def test_scores_do_not_depend_on_the_blocks_of_the_filter(spark, docs, monkeypatch):
    many = docs.withColumn("doc_id", F.col("doc_id") * 1000).unionByName(spark.range(5000).selectExpr("id + 100000 AS doc_id", "'na pel dor' AS text", "'' AS id", "0 AS size"))
    many = many.withColumn("train", F.col("size") % 3 != 1)
    whole = {r.doc_id: r for r in language_model.score_texts(many).collect()}
    monkeypatch.setattr(language_model, "BLOCK", 500)
    assert {r.doc_id: r for r in language_model.score_texts(many).collect()} == whole


def test_passages_are_found_with_edits(spark):
    rng = random.Random(2)
    passage = " ".join(rng.choices(WORDS, k=40))
    changed = passage.replace(" ", "\n", 3).upper()[:60] + passage[60:100] + "zz" + passage[101:]
    other = " ".join(rng.choices(WORDS, k=400))
    docs = spark.createDataFrame([(1, f"{other} {passage} {other}"), (2, changed), (3, other), (4, None), (None, passage), (6, "")], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([(9, passage), (8, None), (7, "x")], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 9), (2, 9), (None, 9)}
    assert next(r for r in found if r.doc_id == 1).start_byte == len(other.encode()) + 1


def test_passages_are_found_with_all_edits_at_one_end():
    rng = random.Random(3)
    for size in (200, 400, 800):
        passage = bytes(rng.choices(b"abcdefghijklmnopqrstuvw ", k=size))
        index = decontamination.PassageIndex([1], [passage], 0.08)
        edits = int(index.edits[0])
        for places in (range(8, 9 * edits, 9), range(size - 9 * edits, size - 8, 9)):
            changed = bytearray(passage)
            for i in places:
                changed[i] = ord("#")
            found = list(index.search([b"z" * 300 + bytes(changed) + b"z" * 300]))
            assert [(doc, item) for doc, item, *_ in found] == [(0, 1)] and found[0][-1] <= edits


def test_fingerprints(docs):
    other = fingerprints.fingerprint(F.concat("text", F.lit(" tail")))
    rows = docs.select("text", fingerprints.fingerprint(F.col("text")).alias("own"), other.alias("longer")).withColumn("near", fingerprints.likeness(F.col("own"), F.col("longer"))).collect()
    by_text = {r.text: r.own for r in rows}
    assert all(r.own and r.own == by_text[r.text] and r.own == sorted(set(r.own)) for r in rows)
    assert all(r.near > 0.9 for r in rows if r.text and len(set(r.text.split())) > 40 and len(r.text) > 5000)


def test_repeated_rows_stay_once(spark):
    rows = [(i, f"{'na pel dor ' * 3}{i}", "en", "web", 34) for i in (1, 1, 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == [1, 2]


def test_rows_without_an_id_reach_the_mix(spark, small):
    rows = [(None if i % 2 else i, f"{'na pel dor ' * 30}{i}", "en", "web", 330) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    good = corpus_pipeline.keep_good_texts(spark, docs, small, threshold=0)
    mixed = {r.text for r in corpus_pipeline.mix_sources(spark, good, small).collect()}
    assert mixed == {text for _, text, *_ in rows}


def test_quality_scores_on_held_out_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = quality.quality_report(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.9
    assert all(0 <= r.score <= 1 for r in rows)
