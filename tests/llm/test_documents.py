"""Operators on documents against brute force, over small rows with nulls, repeats and odd texts."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from cumulus.llm import mixing, packing, resharding, simhash, suffix_dedup, toxicity
from cumulus.llm.tokens import encode
from pyspark.sql import functions as F

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
OTHERS = ("_hash", "row", "_left", "_spans", "left", "version", "mix_slot", "_toxicity", "toxicity")
SCHEMA = "doc_id long, text string, source string, " + ", ".join(f"{name} string" for name in OTHERS)


def words(n, seed, vocabulary=5000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def table(spark, texts, ids=None):
    """Documents with further columns, whose names are common or used by operators inside."""
    ids = ids or range(1, len(texts) + 1)
    return spark.createDataFrame([(i, t, "ab"[k % 2] if k % 5 else None, *OTHERS) for k, (i, t) in enumerate(zip(ids, texts))], SCHEMA)


ODD = [None, "", " \n ", "One", "one two", "é ß x  y", "z" * 30000, "same text here now", "same text here now"]


def test_token_ids_equal_the_published_tokenizer():
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD, "a  <|endoftext|> b<|endoftext|><|endoftext", "<|endoftext|>", "it's 12 34 ,, don't", "a \n b\t\tc ", "　 x  y", " ".join(words(300, 1))]
    ids, starts = encode(pa.array(texts), VOCABULARY, 1)
    for i, text in enumerate(texts):
        assert ids[starts[i]:starts[i + 1]].tolist() == [*one.encode(text or "", add_special_tokens=False).ids, 1]


def test_packing_places_every_token_once(spark):
    texts = [*ODD, *(" ".join(words(n, n)) for n in (5, 90, 700, 1500, 4000)), *["short one"] * 3000]
    pieces = packing.token_pieces(table(spark, texts), VOCABULARY, capacity=256)
    rows = packing.pack(pieces.withColumn("crc", F.crc32("ids")).drop("ids"), ["doc", "start", "crc"], capacity=256).collect()
    ids, starts = encode(pa.array(texts), VOCABULARY, 1)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i in range(len(texts)):
        whole, at = ids[starts[i]:starts[i + 1]], 0
        for r in sorted(by_doc[i + 1], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(whole)
            assert r["crc"] == zlib.crc32(whole[at:at + r["length"]].astype("<u4").tobytes())
            at += r["length"]
        assert at == len(whole)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(ids) >= 0.95 * 256 * len(by_sequence)


def test_packed_sequences_follow_the_mix(spark):
    docs = spark.createDataFrame([(i, " ".join(words(20 + i * 37 % 900, i)), "ab"[i % 4 == 0]) for i in range(1600)],
                                 "doc_id long, text string, source string")
    placed = corpus_pipeline.mixed(spark, docs, "").localCheckpoint()
    slots = {r["doc_id"]: r["mix_slot"] for r in placed.collect()}
    rows = corpus_pipeline.packed(spark, placed, "").collect()
    assert {r["doc_id"] for r in rows} == set(slots)
    by_sequence, tokens = {}, Counter()
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append(r)
        tokens[r["doc_id"]] += r["length"]
    assert all(tokens[r["doc_id"]] == r["doc_tokens"] for r in rows)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    last = 0
    for _, parts in sorted(by_sequence.items()):
        at = 0
        for r in sorted(parts, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048
        stretches = {slots[r["doc_id"]] // 32 for r in parts}
        assert len(stretches) == 1 and min(stretches) >= last
        last = min(stretches)
    assert sum(tokens.values()) >= 0.95 * 2048 * len(by_sequence)


def mixed_units(units, weights, length):
    """Sources of all places, scheduled in ranges of `length`; every source's units must come in order."""
    flow, order, seen = mixing.Flow.of(units, weights), [], Counter()
    borders = flow.borders(length)
    for (start, first), (_, last) in zip(borders, borders[1:]):
        for source, number in zip(*flow.order(start, first, last)):
            assert number == seen[source]
            seen[source] += 1
            order.append(int(source))
    assert [seen[i] for i in range(len(units))] == list(units)
    return flow, order


def test_mix_equals_a_plain_earliest_deadline_schedule():
    for weights in ([1], [1, 1, 1], [5, 3, 2], [17, 1, 1, 4], [1] * 20, [40, 7, 7, 7, 1, 1]):
        total, times = sum(weights), 30
        done, plain = [0] * len(weights), []
        for place in range(total * times):
            released = [i for i, w in enumerate(weights) if done[i] * total // w <= place and done[i] < w * times]
            chosen = min(released, key=lambda i: (-(-(done[i] + 1) * total // weights[i]), i))
            done[chosen] += 1
            plain.append(chosen)
        assert mixed_units([w * times for w in weights], weights, 10**6)[1] == plain


def test_mix_stays_within_one_block_of_the_given_weights():
    draw = random.Random(3)
    drawn = [[draw.random() ** 3 + 0.001 for _ in range(draw.randint(2, 12))] for _ in range(12)]
    for weights in [*drawn, [1.0] * 20, [1.0, 0.0001, 0.3]]:
        flow, order = mixed_units([draw.randint(1, 2500) for _ in weights], weights, 1000)
        seen = [0] * len(weights)
        for place, source in enumerate(order, 1):
            seen[source] += 1
            if place % 7 == 0:  # a block is two units; sources that run out are part of the ideal mix
                assert abs(seen - flow.at(place)).max() < 2


def test_small_sources_get_their_own_weights(spark):
    sizes = {"big": 5000, **{f"s{i}": 4 for i in range(60)}, **{f"m{i}": 25 for i in range(12)}}
    docs = spark.createDataFrame([(k, f"{s} {k}", s) for s, n in sizes.items() for k in range(n)], "doc_id long, text string, source string")
    rows = mixing.mix(docs, block=2, range_units=100).collect()
    places = {2 * r["mix_slot"] + r["mix_place"] for r in rows}
    assert len(rows) == sum(sizes.values()) and places == set(range(len(rows)))
    # None runs out within the first 250 places, about one round of all weights.
    start, total = Counter(r["source"] for r in rows if r["mix_slot"] < 125), sum(n ** 0.5 for n in sizes.values())
    assert all(abs(start[s] - 250 * n ** 0.5 / total) < 2 for s, n in sizes.items())


@pytest.mark.parametrize("weights", [None, {"a": 3.0, None: 1.0}])
def test_mix_keeps_every_document(spark, weights):
    docs = table(spark, [*ODD, *(f"text {i % 50}" for i in range(400))])
    rows = mixing.mix(docs, weights, block=4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1, len(ODD) + 401))
    slots = Counter(r["mix_slot"] for r in rows)
    assert sorted(slots) == list(range(len(slots))) and max(slots.values()) == 4
    assert mixing.mix(docs.limit(0), weights).count() == 0


def test_reshard_evens_sizes_and_moves_the_fewest_bytes(spark, tmp_path):
    texts = [*ODD, *(" ".join(words(5 + i % 40, i)) for i in range(2000))]
    docs = table(spark, texts).withColumn("shard", F.when(F.col("doc_id") < 1500, 0).otherwise(F.col("doc_id") % 4).cast("int"))
    docs.write.partitionBy("shard").parquet(f"{tmp_path}/old")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    got = resharding.reshard(spark, f"{tmp_path}/old", f"{tmp_path}/new", 4, size, ["doc_id", "text"])
    new = {r["doc_id"]: (r["shard"], r["size"], r["text"]) for r in got.withColumn("size", size).collect()}
    assert {i: t for i, (_, _, t) in new.items()} == dict(enumerate(texts, 1))
    totals = Counter()
    for shard, n, _ in new.values():
        totals[shard] += n
    mean = sum(totals.values()) / 4
    assert all(abs(n - mean) < 1000 for n in totals.values())
    old = {r["doc_id"]: r["shard"] for r in docs.collect()}
    gained = sum(n for i, (s, n, _) in new.items() if s != old[i])
    before = Counter()
    for i, s in old.items():
        before[s] += new[i][1]
    assert gained <= sum(max(0, n - mean) for n in before.values()) + 4000


def test_reshard_of_an_empty_table_is_empty(spark, tmp_path):
    docs = table(spark, ["a"]).withColumn("shard", F.lit(0)).limit(0)
    docs.write.partitionBy("shard").parquet(f"{tmp_path}/old")
    assert resharding.reshard(spark, f"{tmp_path}/old", f"{tmp_path}/new", 4, F.lit(1), ["doc_id"], docs.schema).count() == 0


def test_clean_documents_keep_all_their_columns(spark, tmp_path):
    # Made-up insults stand for toxic text.
    docs = table(spark, [" ".join([*words(40, s, 300), *(["clodhead"] if s % 2 else []), *words(20, s + 999, 300)]) for s in range(360)])
    labels = docs.select("doc_id", F.pmod(F.col("doc_id") + 1, F.lit(2)).cast("int").alias("toxic"), F.lit(1).alias("quality"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.clean(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {r["doc_id"] for r in rows} == set(range(1, 361, 2)) and all(tuple(r[3:]) == OTHERS for r in rows)


def brute_print(text):
    parts = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    base = words(400, 5)
    near = [" ".join([*base[:k], "new", *base[k + 1:]]) for k in range(0, 400, 9)]
    texts = [*ODD, " ".join(base), *near, *near[:5], *(" ".join(words(30, s)) for s in range(60))]
    prints = [brute_print(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = {r["node"]: (r["bits"] % 2**64, r["component"]) for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert got == {i + 1: (p, g + 1) for i, (p, g) in enumerate(zip(prints, group))}
    kept = simhash.keep_one(table(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g + 1 for g in group})
    assert simhash.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    shared, other = words(80, 11), words(60, 12)
    texts = [*ODD, " ".join(shared), " ".join([*words(40, 1), *shared, *words(30, 2)]), " ".join([*other, *words(9, 3), *shared[:55]]),
             " ".join([*shared[20:69], "end"]), " ".join([*words(70, 4), *other]), " ".join(other * 3)]
    seen, expected = set(), set()
    for doc, text in enumerate(texts, 1):
        parts = (text or "").split()
        for i in range(len(parts) - 49):
            window = tuple(parts[i:i + 50])
            if window in seen:
                expected.update((doc, k) for k in range(i, i + 50))
            seen.add(window)
    rows = suffix_dedup.repeated_passages(table(spark, texts)).collect()
    assert {(r["doc"], k) for r in rows for k in range(r["start"], r["end"])} == expected
    left = {r["doc_id"]: r["text"] for r in suffix_dedup.remove_repeats(table(spark, texts)).collect()}
    for doc, text in enumerate(texts, 1):
        rest = [w for k, w in enumerate((text or "").split()) if (doc, k) not in expected]
        assert (left.get(doc) or "").split() == rest


def test_every_later_copy_of_a_short_passage_is_found(spark):
    shared, ids = words(55, 21), list(range(1, 51))
    random.Random(4).shuffle(ids)
    texts = [" ".join([*(f"before{i}-{k}" for k in range(20 + i)), *shared, *(f"after{i}-{k}" for k in range(30))]) for i in range(50)]
    rows = suffix_dedup.repeated_passages(table(spark, texts, ids)).collect()
    assert sorted((r["doc"], r["start"], r["end"]) for r in rows) == sorted(
        (doc, 20 + i, 75 + i) for i, doc in enumerate(ids) if doc != 1)


def test_repeated_rows_keep_their_text_once(spark):
    one, two, three = (" ".join(words(n, n)) for n in (60, 70, 80))
    docs = table(spark, [one, one, two, three, "short", "short", None, None], [1, 1, 2, 2, 3, 3, 4, 4])
    assert suffix_dedup.repeated_passages(docs).count() == 0
    kept = suffix_dedup.remove_repeats(simhash.keep_one(docs.where("doc_id < 3")))
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([(1, one), (2, two), (2, three)])
    assert simhash.keep_one(docs.where("doc_id = 3")).count() == simhash.keep_one(docs.where("doc_id = 4")).count() == 1


def test_a_place_is_no_copy_of_itself_across_batches(spark):
    shared = words(60, 31)
    texts = [" ".join([*shared, *(f"end{i}-{k}" for k in range(9))]) for i in range(40)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = suffix_dedup.repeated_passages(table(spark, texts)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted((r["doc"], r["start"], r["end"]) for r in rows) == [(i, 0, 60) for i in range(2, 41)]


def test_network_gradient_and_learning(spark):
    text = toxicity.Text(pa.array(["You clod, go away now", "fine day", None, "a " * 60 + "clod"]))
    model = {k: v.astype(np.float64) for k, v in toxicity.new_model().items()}
    weight = np.arange(1, 1 + text.windows.shape[1]) * 0.3
    loss = lambda: float((toxicity._read(model, toxicity._inputs(model, text)[1], text.windows)[0] * weight).sum())
    gradient, _ = toxicity._gradient(model, text, lambda logits: weight)
    for name, g in gradient.items():
        at = np.unravel_index(np.argmax(np.abs(g)), g.shape)
        here = model[name][at]
        model[name][at] = here + 0.01
        up = loss()
        model[name][at] = here - 0.01
        slope = (up - loss()) / 0.02
        model[name][at] = here
        assert abs(slope - g[at]) < 1e-4 + 0.01 * abs(slope)
    # Made-up insults stand for toxic text.
    texts = [" ".join([*words(60, s, 300), *(["clodhead"] if s % 2 else []), *words(20, s + 999, 300)]) for s in range(240)]
    trained = toxicity.train(texts[:200], np.arange(200) % 2)
    scored = toxicity.score(table(spark, [*texts[200:], *ODD]), trained).collect()
    scores = {r["doc_id"]: r["score"] for r in scored}
    assert all((scores[k + 1] >= 0.5) == bool(k % 2) for k in range(40))
    assert all(scores[k] == 0 for k in (41, 42, 43)) and all(0 <= x <= 1 for x in scores.values())
