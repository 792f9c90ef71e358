"""Tokens, classifiers, mixing, archives and fingerprints on made-up texts."""

from __future__ import annotations

import io
import random
import re

import numpy as np
from pyspark.sql import functions as F

from dockline.llm import bpe, fingerprints, language, mixing, quality, token_counts, warc
from dockline.llm.jobs import language_predictions, quality_scores

ODD_TEXTS = [None, "", " ", "a", "  a  b \n c", "héé <|endoftext|> x<|endoftext|>y", "日本語 テスト", "\x1c \x1c a", " " * 700 + "x",
             "ab" * 5000, "x's 'll  don't\t\tq\x85r", "½ ² a½ ࢏࢏ b c", "one two three " * 3000]


def test_tokens_are_those_of_the_library(documents, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    docs = documents(list(enumerate(ODD_TEXTS)))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD_TEXTS)}
    encoded = bpe.encode_documents(docs, tokenizer).collect()
    assert {r.doc_id: np.frombuffer(r.tokens or b"", "<u4").tolist() for r in encoded} == ids
    assert {r.doc_id: r.decoded for r in encoded} == {i: library.decode(x, skip_special_tokens=False) for i, x in ids.items()}
    counts = token_counts.count_tokens(docs, tokenizer, limit=5).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in counts} == {
        i: (len((t or "").encode()), len(ids[i]), len(ids[i]) > 5) for i, t in enumerate(ODD_TEXTS)}


def test_settled_characters_encode_alike(tokenizer):
    encoder, counter = bpe.ChunkEncoder(tokenizer), token_counts.TokenCounter(tokenizer)
    for c in map(chr, [*range(0x250), *range(0x2010, 0x203B), 0x20AC]):
        text = f"a{c}1{c}{c} {c}. {c} b{c}"
        ids = encoder.pairs.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode_part(text), "<u4").tolist() == ids
        assert counter.count_word(text) == len(ids)


def test_mix_meets_its_targets(documents):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(0, 60)) if i % 50 else None) for i in range(600)] + [(700, "long " * 4000)]
    docs = documents(rows)
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    words = {i: len((t or "").split()) for i, t in rows}
    assert all(r["size"] == words[r.doc_id] and r.taken == r["size"] * r.copies and r.copies <= 2 for r in found)
    total, by_source = sum(words.values()), {}
    for r in found:
        by_source.setdefault(r.source, []).append(r)
    targets = {s: rows[0].target for s, rows in by_source.items()}
    sizes = {s: rows[0].source_size for s, rows in by_source.items()}
    assert abs(sum(targets.values()) - 1.5 * total) < 1
    weights = dict(zip(sorted(by_source, key=lambda s: (s is None, s)), [3, 1, 2, 3]))
    level = max(targets[s] / weights[s] for s in targets)
    assert all(abs(targets[s] - min(2 * sizes[s], level * weights[s])) < 1e-6 * total for s in targets)
    assert all(abs(sum(r.taken for r in rows) - targets[s]) <= 0.02 * sizes[s] + 30 for s, rows in by_source.items() if s)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, again), key=str)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_classifiers_hold_up_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_scores(spark, folder).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    told = language_predictions(spark, folder).join(langs, "doc_id").where("held_out")
    assert told.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_language_of_very_long_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang IS NOT NULL AND text IS NOT NULL")
    joined = {r.lang: r.text for r in docs.groupBy("lang").agg(F.array_join(F.collect_list("text"), " ").alias("text")).collect()}
    long = [(text * (1 + 2_000_000 // len(text)))[:2_000_000] for text in joined.values()]
    names, scores = language.train(docs).predict(long)
    assert names == list(joined) and min(scores) > 0.8


def test_classifiers_without_anything_to_learn(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "12 ."), (4, "word")])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = [r[0] for r in docs.select(quality.quality_score("text", quality.train(docs, labels))).collect()]
    assert scores == [0.5] * 4
    model = language.train(docs)
    assert [r[0].lang_pred for r in docs.select(language.language_of("text", model)).collect()] == ["und", "und", "und", "en"]
    assert docs.select(language.language_of("text", language.train(docs.limit(0)))).first()[0].lang_pred == "und"


def test_factorised_pairs_equal_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    model = quality.FactorisationMachine(0.3, rng.normal(size=quality.SLOTS), rng.normal(size=(quality.SLOTS, 3)))
    slots, values = quality.features("some words, some more")
    pairs = sum(model.factors[a] @ model.factors[b] * x * y for i, (a, x) in enumerate(zip(slots, values))
                for b, y in list(zip(slots, values))[i + 1:])
    assert np.isclose(model.margin(slots, values), 0.3 + model.weights[slots] @ values + pairs)


def test_archive_round_trip_and_pushdown(spark, tmp_path):
    pages = spark.createDataFrame([(3, "http://a.example/\r\nX: y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""),
                                   (6, "u", "WARC/1.1\r\n\r\n" * 9), (None, "u", "<p>é</p>")], "page_id long, url string, html string")
    warc.register(spark)
    for _ in range(2):
        warc.page_records(pages).write.format("warc").mode("append").save(str(tmp_path / "w"))
    (tmp_path / "w" / "left-over.warc.gz").write_bytes(b"not finished")
    load = lambda: spark.read.format("warc").load(str(tmp_path / "w"))
    records = load()
    found = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload and r.payload.decode()) for r in records.collect()}
    assert found == {
        ("urn:page:1", "response", None, 9, "<p>é</p>"), ("urn:page:3", "revisit", "urn:page:1", 9, None),
        ("urn:page:2", "response", None, 0, b""), ("urn:page:5", "revisit", "urn:page:2", 0, None),
        ("urn:page:6", "response", None, 108, "WARC/1.1\r\n\r\n" * 9), ("urn:page:", "response", None, 9, "<p>é</p>")}
    wanted = load().where("record_type = 'revisit' AND target_uri = 'u'")
    assert [r.record_id for r in wanted.collect()] == ["urn:page:5"] * 2
    assert records.count() == 12


def test_a_reader_of_headers_skips_payloads():
    class Counted(io.BytesIO):
        taken = 0

        def read(self, n=-1):
            data = super().read(n)
            Counted.taken += len(data)
            return data

    noise = random.Random(1).randbytes(5_000_000)
    data = warc.member(warc.to_record({"record_id": "a", "record_type": "response", "payload": noise}))
    record = warc._Member(Counted(data * 2), 0)
    assert warc.headers_of(record.until(b"\r\n\r\n"))["warc-type"] == "response"
    assert record.end() == len(data) and Counted.taken < 100_000


def test_unwanted_ordinary_pages_cost_their_headers_only():
    class Counted(io.BytesIO):
        taken = 0

        def readinto(self, room):
            n = super().readinto(room)
            Counted.taken += n
            return n

    rng = random.Random(2)
    pages = [" ".join(f"made-up {rng.randrange(10**6)}" for _ in range(rng.choice([20, 1500]))).encode() for _ in range(600)]
    data = b"".join(warc.member(warc.to_record({"record_id": str(i), "record_type": "response", "payload": page})) for i, page in enumerate(pages))
    file, at = warc.buffered(Counted(data)), 0
    for i, page in enumerate(pages):
        record = warc._Member(file, at)
        assert warc.headers_of(record.until(b"\r\n\r\n"))["warc-record-id"] == f"<{i}>"
        assert len(record.ready) <= warc.HEADER_STEP
        if i % 50 == 0:
            assert record.rest().rstrip().endswith(page)
        at = record.end()
    assert at == len(data) and Counted.taken < 1.2 * len(data)


def test_fingerprints_tell_versions_apart(spark, documents):
    rng = random.Random(8)
    words = lambda n: " ".join(str(rng.randrange(1000)) for _ in range(n))
    a = "\n".join(words(20) for _ in range(30))
    rows = [(0, a), (1, a + "\n" + words(9)), (2, words(400)), (3, None), (4, " "), (5, a)]
    docs = documents(rows)
    digests = docs.select("doc_id", fingerprints.paragraph_digests(F.col("text")).alias("own")).withColumn(
        "fingerprint", fingerprints.fingerprint(F.col("own")))
    prints = {r.doc_id: r.fingerprint for r in digests.collect()}
    assert prints[0] == prints[5] != prints[1] and prints[3] == prints[4]
    pairs = digests.alias("x").crossJoin(digests.alias("y")).select(
        F.col("x.doc_id").alias("i"), F.col("y.doc_id").alias("j"), F.col("x.own").alias("own"), F.col("y.own").alias("other"))
    pieces = {i: set(re.findall(fingerprints.PARAGRAPH, t or "")) for i, t in rows}
    expected = {(i, j): len(x & y) / len(x | y) if x | y else 1.0 for i, x in pieces.items() for j, y in pieces.items()}
    for room in (4096, 0):  # tables without room fail at first and are tried again
        near = fingerprints.with_likeness(pairs, ["i", "j"], "own", ["other"], room).collect()
        assert {(r.i, r.j): round(r.near_other, 9) for r in near} == {k: round(v, 9) for k, v in expected.items()}


def test_fingerprints_tell_which_paragraphs_differ(spark):
    many = [f"line {i}" for i in range(60)]
    texts = {0: many, 1: many[2:] + ["new"], 2: many[30:], 3: [], 4: many[:1]}
    prints = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "i int, text string").select(
        "i", fingerprints.paragraph_digests(F.col("text")).alias("own")).withColumn("sketch", fingerprints.fingerprint(F.col("own")))
    one = spark.createDataFrame([(line,) for line in [*many, "new"]], "line string").select("line", fingerprints.paragraph_digests(F.col("line"))[0])
    digest = dict(map(tuple, one.collect()))
    pairs = prints.crossJoin(prints.toDF("j", "other", "other_sketch"))
    expected = {(i, j): {(digest[x], 1) for x in set(a) - set(b)} | {(digest[x], -1) for x in set(b) - set(a)}
                for i, a in texts.items() for j, b in texts.items()}
    told = {(r.i, r.j): r.told for r in pairs.select("i", "j", fingerprints.stored_differences(F.col("sketch"), F.col("other_sketch")).alias("told")).collect()}
    assert told[0, 2] is None and told[0, 1] is not None
    assert all(set(map(tuple, found)) == expected[k] for k, found in told.items() if found is not None)
    # Digests are left out where the fingerprints do, so they cannot have been used.
    needed = F.when(fingerprints.stored_differences(F.col("sketch"), F.col("other_sketch")).isNull(), F.col("own"))
    for rows, stored in ((pairs, None), (pairs.withColumn("own", needed), {"own": "sketch", "other": "other_sketch"})):
        found = fingerprints.with_likeness(rows, ["i", "j"], "own", ["other"], 0, stored).collect()
        assert {(r.i, r.j): set(map(tuple, r.differing_other)) for r in found} == expected
        assert all(len(r.differing_other) == len(expected[r.i, r.j]) for r in found)
        assert {(r.i, r.j): round(r.near_other, 9) for r in found} == {
            (i, j): round(len(set(a) & set(b)) / (len(set(a) | set(b)) or 1), 9) if a or b else 1.0 for i, a in texts.items() for j, b in texts.items()}
