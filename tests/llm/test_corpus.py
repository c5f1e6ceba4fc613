"""Corpus operators against brute-force versions, exact round trips and odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logloom.llm import decontamination, near_texts, near_vectors as near_vectors_module
from logloom.llm.decontamination import contaminated_passages
from logloom.llm.language import codewords, fit_languages, identify_languages
from logloom.llm.near_texts import near_duplicates
from logloom.llm.near_vectors import near_vectors
from logloom.llm.packing import binary_lengths, pack
from logloom.llm.personal_data import disguised_spans, find_personal_data, luhn, mask_personal_data, masked, plain_spans
from logloom.llm.repeats import remove_repeats
from logloom.llm.sharding import shard_documents
from logloom.llm.token_store import Codes, encode_codes, read_token_store, write_token_store
from logloom.llm.tokens import END_ID, vocabulary_path

WORDS = ["river", "stone", "l'été", "Über", "don't", "end.", "x_1", "数", "a", "of", "ﬁn", "(b)"]
# texts made up for these tests, among them null, empty and repeated ones
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one"), (5, "one"), (None, "no id"), (7, "é" * 5000),
       (8, "word " * 3000), (9, "<|endoftext|> here"), (10, "12 34 !?")]


def made_up_texts(count=60, longest=80, seed=1):
    pick = random.Random(seed)
    return ODD + [(100 + i, " ".join(pick.choices(WORDS, k=pick.randint(1, longest)))) for i in range(count)]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts with further columns named like those that the operators use inside."""
    return _table(spark, made_up_texts())


def _table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.length("text").cast("long").alias("n_chars"),
        *[F.lit(None).cast("int").alias(c) for c in ("id", "row", "key", "source", "score", "ids")])


def _ids(rows):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID]) for i, t in rows]


def test_packing_cuts_into_powers_of_two_and_loses_nothing(documents):
    pieces = pack(documents, vocabulary_path(), 64).collect()
    assert all(p.length & (p.length - 1) == 0 and p.length <= 64 for p in pieces)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    got = Counter((p.doc_id, p.start, np.frombuffer(p.ids, "<u4").tobytes()) for p in pieces)
    expected = Counter()
    for i, ids in _ids(made_up_texts()):
        at = 0
        for n in binary_lengths(len(ids), 64):
            expected[i, at, np.array(ids[at:at + n], "<u4").tobytes()] += 1
            at += n
        assert at == len(ids)
    assert got == expected


def test_codes_give_every_id_back_alone_and_together():
    ids = np.random.default_rng(2).integers(0, 1 << 20, 3000).astype(np.uint32)
    ids[::3] %= 200
    codes = Codes(encode_codes(ids))
    assert (codes.all() == ids).all() and len(codes) == len(ids)
    assert all(codes[i] == ids[i] for i in [0, 511, 512, 513, 1024, 2999, *range(0, 3000, 37)])
    assert len(Codes(encode_codes(ids[:0]))) == 0


def test_token_store_round_trip(spark, documents, scratch):
    write_token_store(documents, vocabulary_path(), f"{scratch}/store")
    rows = read_token_store(spark, f"{scratch}/store").orderBy("start").collect()
    expected = sorted(_ids(made_up_texts()), key=lambda x: (x[0] is not None, x[0] or 0))
    assert [r.doc_id for r in rows] == [i for i, _ in expected]
    assert [r.start for r in rows] == list(np.cumsum([0, *[r.n_tokens for r in rows]])[:-1])
    assert Counter((r.doc_id, r.ids) for r in rows) == Counter(
        (i, np.array(ids, "<u4").tobytes()) for i, ids in expected)


def test_repeats_are_removed_as_by_comparing_all_windows(spark):
    pick, size = random.Random(4), 12
    rows = ODD + [(100 + i, pick.choice(["", " "]) + pick.choice(" \t").join(pick.choices("ab", k=pick.randint(0, 40))))
                  for i in range(150)]
    words = [re.findall("[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[k:k + size]) for w in words for k in range(len(w) - size + 1))
    expected = Counter()
    for (i, _), w in zip(rows, words):
        cut = {j for k in range(len(w) - size + 1) if seen[tuple(w[k:k + size])] > 1 for j in range(k, k + size)}
        expected[i, len(w), len(cut), " ".join(x for k, x in enumerate(w) if k not in cut)] += 1
    assert Counter(map(tuple, remove_repeats(_table(spark, rows), size).collect())) == expected


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in text.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_plain_identifiers_match_simple_patterns():
    pick = random.Random(6)
    parts = ["a", "@", "b.c", "1", "22", "333", ".", " ", "-", "+", "(", "4111111111111111", "%", "1.2.3.4", "@x.y", "é"]
    for _ in range(20000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        assert plain_spans(text) == [(k, *m.span()) for k, p in PATTERNS.items()
                                     for m in re.finditer(p, text) if _valid(k, m[0])], text


@pytest.mark.parametrize("text, kind, found", [  # invented identifiers
    ("write to jane.doe [at] example (dot) com now", "email", "jane.doe [at] example (dot) com"),
    ("jane at example dot co dot uk", "email", "jane at example dot co dot uk"),
    ("ask ѕаrа@ехаmplе.com", "email", "ѕаrа@ехаmplе.com"),
    ("call plus one (415) 555 two six seven one.", "phone", "plus one (415) 555 two six seven one"),
    ("card four one one one 1111 1111 one one one one", "card", "four one one one 1111 1111 one one one one"),
    ("10 dot 0 dot 0 dot 1 is up", "ip", "10 dot 0 dot 0 dot 1"),
])
def test_disguises_map_back_to_the_source(text, kind, found):
    assert [(k, text[a:b]) for k, a, b in disguised_spans(text, plain_spans(text))] == [(kind, found)]
    assert masked(text) == text.replace(found, f"[{kind}]")


def test_ordinary_prose_is_left_alone(documents):
    for text in ("look at the dot matrix", "meet me at example.com", "one of two", "at 10.30 on 1.2.2026"):
        assert masked(text) == text
    assert find_personal_data(documents).count() == documents.count()
    assert mask_personal_data(documents).columns == documents.columns
    assert Counter(map(tuple, mask_personal_data(documents).collect())) == Counter(map(tuple, documents.collect()))


def test_python_gets_each_text_once(spark, monkeypatch):
    # the address is made up for this test
    docs = spark.createDataFrame([(1, "write to a@example.org", 99, "en"), (2, "no address", 99, "en"), (3, None, 99, "en")],
                                 "doc_id long, text string, n_chars int, lang string")
    sent, run = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, *a, **k: sent.append(df.schema.simpleString()) or run(df, *a, **k))
    assert [tuple(r) for r in mask_personal_data(docs).orderBy("doc_id").collect()] == [
        (1, "write to [email]", 16, "en"), (2, "no address", 99, "en"), (3, None, 99, "en")]
    assert corpus_pipeline.keep_known_language(spark, docs, "").columns == docs.columns
    assert len(sent) > 1 and all(s.count("text:string") <= 1 for s in sent)


def test_languages_are_told_apart_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs, ~held_out)
    right = identify_languages(docs.where(held_out).select("text", "lang"), model)
    assert right.where("lang_pred = lang").count() > 0.97 * right.count()


def test_language_of_odd_texts(documents, spark):
    model = fit_languages(documents)
    rows = identify_languages(documents.select("doc_id", "text"), model).collect()
    assert len(rows) == documents.count()
    for r in rows:
        has_letter = any(map(str.isalpha, r.text or ""))
        assert r.lang_pred == ("en" if has_letter else "und") and 0 <= r.score <= 1
    assert fit_languages(documents.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(documents.select("text"), None).collect()} == {"und"}
    for n in (2, 4, 6, 9, 40):
        code = codewords(n)
        assert min((code[i] != code[j]).sum() for i in range(n) for j in range(i)) >= (1 if n == 2 else 2)


def test_near_copies_share_a_group_and_others_do_not(spark):
    pick = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = list(ODD)
    for group in range(20):
        base = pick.choices(vocabulary, k=200)
        for copy in range(4):  # up to two of 200 words differ from the original
            text = list(base)
            for _ in range(copy % 3):
                text[pick.randrange(200)] = "changed"
            rows.append((1000 * (group + 1) + copy, " ".join(text)))
    found = near_duplicates(_table(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id and r.doc_id >= 1000:
            assert r.group_id == r.doc_id // 1000 * 1000 and r.kept == (r.doc_id % 1000 == 0)
    assert [r.kept for r in found if r.doc_id in (1, 2, 3)] == [True] * 3
    assert sum(r.kept for r in found if r.doc_id in (4, 5)) == 1


def test_a_drifting_text_stays_one_group(spark, monkeypatch):
    """Each text is like the next ones, but the first and the last share nothing."""
    monkeypatch.setattr(near_texts, "BLOCK_BYTES", 5000)
    words = [f"w{i}" for i in range(600)]
    rows = [(i, " ".join(words[4 * i:4 * i + 200])) for i in range(100)]
    assert {r.group_id for r in near_duplicates(_table(spark, rows)).collect()} == {0}


@pytest.mark.parametrize("high", [0, 1])
def test_groups_are_linked_as_by_comparing_all_pairs(high):
    pick = random.Random(4)
    base = [pick.sample(range(1 << 32), 40) for _ in range(5)]
    sets = [sorted(pick.choice(base)[:pick.randint(30, 40)] + pick.sample(range(1 << 32), pick.randint(0, 4)))
            for _ in range(60)]
    part = [i % 2 if high else 0 for i in range(60)]
    members = pa.table({"key": range(60), "component": range(60), "part": part, "low": [0] * 60, "high": [high] * 60,
                        "grams": [np.array(s, "<u4").tobytes() for s in sets]})
    found = near_texts.link_groups(members, np.ones(1 << near_texts.BUCKET_BITS), 0.8).to_pylist()

    def groups(links):
        of = list(range(60))
        for a, b in links:
            of = [of[a] if g == of[b] else g for g in of]
        return {frozenset(i for i in range(60) if of[i] == g) for g in of}

    alike = [(a, b) for a in range(60) for b in range(a) if (part[a] != part[b] or not high)
             and len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})]
    assert groups((r["a"], r["b"]) for r in found) == groups(alike)
    assert len(groups(alike)) < 60


def test_edited_benchmark_items_are_found(spark):
    pick = random.Random(9)
    vocabulary = [f"w{i}" for i in range(500)]
    text = lambda n: pick.choices(vocabulary, k=n)
    items = [(i, text(40)) for i in range(30)]
    rows, expected = list(ODD), set()
    for i, words in items:
        edited = list(words)
        edited[10], edited[25] = "other", "new words"
        del edited[30]
        rows.append((1000 + i, " ".join([*text(50), *edited, *text(50)]).upper()))
        rows.append((2000 + i, " ".join(text(150))))
        expected.add((1000 + i, i))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(90, None), (91, ""), (92, "one")],
                                      "item_id long, text string")
    found = contaminated_passages(_table(spark, rows), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert contaminated_passages(_table(spark, rows), benchmark.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    pick = random.Random(10)
    rows = ODD + [(100 + i, "x" * pick.randint(0, 300)) for i in range(3000)] + [(9000 + i, "copy " * 20) for i in range(1500)]
    got = shard_documents(_table(spark, rows), 7).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    for shard in range(7):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_benchmark_blocks_are_stored_one_by_one(spark, monkeypatch):
    items = [(i, " ".join(f"b{i}w{k}" for k in range(12))) for i in range(8)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    names, stored = [], decontamination.stored
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    monkeypatch.setattr(decontamination, "stored", lambda df, name: names.append(name) or stored(df, name))
    found = contaminated_passages(_table(spark, items), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i, _ in items}
    assert len(names) == sum(len(t) for _, t in items) // 300 + 1


def test_bytes_words_and_rows_are_all_even(spark, data_root):
    got = shard_documents(spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")), 40)
    loads = np.array(got.groupBy("shard").agg(F.sum("size"), F.sum("tokens"), F.count("*")).collect(), float)[:, 1:]
    assert len(loads) == 40
    assert (np.abs(loads / loads.mean(0) - 1) < [0.002, 0.01, 0.01]).all()
    assert got.groupBy("text_crc32").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0


def test_equal_texts_share_a_shard_unless_they_exceed_it(spark):
    pick = random.Random(13)
    words = [" ".join(pick.choices(WORDS, k=20)) + f" {g}" for g in range(60)]
    rows = [(i, words[i % 60]) for i in range(1800)] + [(5000 + i, "many copies") for i in range(3000)]
    shards = {}
    for r in shard_documents(_table(spark, rows), 7).collect():
        shards.setdefault(r.text_crc32, set()).add(r.shard)
    assert len(shards.pop(zlib.crc32(b"many copies"))) > 1
    assert len(shards) == 60 and all(len(s) == 1 for s in shards.values())


def test_vector_links_match_all_pairs(spark):
    random_ = np.random.default_rng(11)
    centres = random_.normal(size=(40, 8))
    vectors = [(i, (centres[i % 40] + random_.normal(size=8) * 0.25).tolist()) for i in range(900)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(5)]
    bad = [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [float("nan")] * 8), (2004, [1.0, None] * 4),
           (2005, [float("inf")] + [1.0] * 7)]
    frame = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<double>").withColumn("key", F.lit("x"))
    unit = np.array([v for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.array([i for i, _ in vectors])
    while True:
        new = np.minimum(label, np.where(linked, label, 1 << 40).min(1))
        if (new == label).all():
            break
        label = new
    expected = {(i, n, c, i == c) for (i, _), n, c in zip(vectors, linked.sum(1).tolist(), label.tolist())}
    assert {tuple(r) for r in near_vectors(frame).collect()} == expected | {(i, 0, i, True) for i, _ in bad}


def test_distant_blocks_of_vectors_are_never_paired(spark, monkeypatch):
    monkeypatch.setattr(near_vectors_module, "SEQUENCE", 50)
    random_ = np.random.default_rng(12)
    centres = np.eye(16)[:12] * 3
    cluster = np.repeat(np.arange(12), 150)
    vectors = centres[cluster] + random_.normal(size=(len(cluster), 16)) * 0.05
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    pairs, near_blocks = [], near_vectors_module.near_blocks
    monkeypatch.setattr(near_vectors_module, "near_blocks", lambda blocks, cosine: pairs.append(
        (blocks.count(), near_blocks(blocks, cosine).count())) or near_blocks(blocks, cosine))
    got = near_vectors(frame).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(149, 150 * k) for k in range(12)}
    blocks, paired = pairs[0]
    assert blocks >= 36 and paired < 0.4 * blocks * (blocks + 1) / 2


def test_documents_without_language_labels_are_kept(spark, documents):
    import corpus_pipeline

    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_language(spark, unlabelled, "")
    assert kept.columns == unlabelled.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(
        i for i, t in made_up_texts() if any(map(str.isalpha, t or "")))


def test_pipeline_keeps_clean_documents_and_their_columns(spark, scratch, data_root):
    import corpus_pipeline

    pick = random.Random(12)
    base = os.path.join(data_root, "sf0.001")
    leak = spark.read.parquet(f"{base}/benchmark.parquet").first().text
    clean = [(i, " ".join(pick.choices([f"w{k}" for k in range(2000)], k=80))) for i in range(100, 130)]
    mail = "write to made.up@example.com " + clean[0][1][::-1]  # an invented address
    rows = clean + [(1, None), (2, "12 !"), (3, clean[0][1]), (4, f"see {leak} there"), (5, mail)]
    docs = _table(spark, rows)
    docs.write.parquet(f"{scratch}/0")
    kept = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = spark.read.parquet(f"{scratch}/{k}")
        result = stage(spark, docs, base)
        if k < 4:
            assert result.columns == docs.columns
        result.write.parquet(f"{scratch}/{k + 1}")
        kept.append({r.doc_id for r in spark.read.parquet(f"{scratch}/{k + 1}").select("doc_id").collect()})
    everything = {i for i, _ in rows}
    assert kept[0] == everything - {1, 2}
    assert len(kept[1]) == len(kept[0]) - 1 and len(kept[1] & {3, 100}) == 1
    assert kept[2] == kept[1] - {4} and kept[4] == kept[3] == kept[2]
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{scratch}/4").collect()}
    assert text[5] == mail.replace("made.up@example.com", "[email]") and text[101] == clean[1][1]
    assert hashlib.sha256(text[102].encode()).digest() == hashlib.sha256(clean[2][1].encode()).digest()


@pytest.mark.parametrize("stage", ["keep_one_of_each_group", "drop_benchmark_leaks"])
def test_stages_keep_the_same_rows_when_files_are_split_otherwise(spark, scratch, data_root, stage):
    import corpus_pipeline

    base = os.path.join(data_root, "sf0.01")
    spark.read.parquet(f"{base}/documents.parquet").repartition(7).write.parquet(f"{scratch}/docs")
    kept, setting = [], "spark.sql.leafNodeDefaultParallelism"
    try:
        for before, after in [(4, 4), (4, 1), (1, 6)]:
            spark.conf.set(setting, before)
            docs = getattr(corpus_pipeline, stage)(spark, spark.read.parquet(f"{scratch}/docs"), base)
            spark.conf.set(setting, after)
            docs.write.parquet(f"{scratch}/kept{len(kept)}")
            kept.append(spark.read.parquet(f"{scratch}/kept{len(kept)}").select(F.xxhash64("text")).collect())
    finally:
        spark.conf.unset(setting)
    assert 0 < len(kept[0]) < 1000
    assert all(Counter(rows) == Counter(kept[0]) for rows in kept)


def test_leaks_do_not_depend_on_how_items_share_blocks(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.01")
    docs, items = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "benchmark"))
    found = []
    for size in (decontamination.BLOCK_BYTES, 4000):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        found.append(Counter(map(tuple, contaminated_passages(docs, items).collect())))
    assert found[0] and found[0] == found[1]
