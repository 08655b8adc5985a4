"""Archives, chat windows and vector searches against brute force over small made-up rows."""

import gzip
import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from cumulus.llm import archives, chat, top_k, vector_join


def test_archives_round_trip(spark, tmp_path):
    payloads = [b"", b"short", b"short", "é\r\n\r\nWARC/1.0\r\n".encode() * 80, b"x\n" * 900, b"x\n" * 900, b"x\n" * 900]
    for version in (1, 2):
        more = b"200 - - 0 f.arc " if version == 2 else b""
        body = b"%d 0 made\nfields\n" % version
        data = b"filedesc://f.arc 0.0.0.0 20200101000000 text/plain " + more + b"%d\n" % len(body) + body
        for i, payload in enumerate(payloads):
            block = b"HTTP/1.1 200 OK\r\nN: %d\r\n\r\n" % (10 * version + i) + payload
            data += b"\nhttp://h/a b 192.0.2.1 20200102030405 text/html " + more + b"%d\n" % len(block) + block
        data += b"\n\nno header\nhttp://h/cut 192.0.2.1 20200102030405 text/html " + more + b"999\ncut off"
        (tmp_path / "arc").mkdir(exist_ok=True)
        (tmp_path / "arc" / f"{version}.arc.gz").write_bytes(gzip.compress(data))
    number = F.regexp_extract(F.col("head").cast("string"), r"N: (\d+)", 1).cast("long")
    archives.write_warc(archives.convert(archives.read_arc(spark, f"{tmp_path}/arc"), prefer=number), f"{tmp_path}/warc")
    rows = archives.read_warc(spark, f"{tmp_path}/warc").withColumn("n", number).collect()
    ids = {r["record_id"]: r["n"] for r in rows}
    assert len(ids) == 14 and {r["date"] for r in rows} == {"2020-01-02T03:04:05Z"}
    for r in rows:
        payload = payloads[r["n"] % 10]
        assert r["digest"] == "sha1:" + hashlib.sha1(payload).hexdigest()
        first = max(10 * v + i for v in (1, 2) for i, p in enumerate(payloads) if p == payload)
        if len(payload) >= 1000 and r["n"] != first:
            assert r["warc_type"] == "revisit" and ids[r["refers_to"]] == first and r["payload"] == b""
        else:
            assert r["warc_type"] == "response" and r["refers_to"] is None and bytes(r["payload"]) == payload


def test_chat_windows_keep_every_turn_once(spark):
    # Made-up turns, some of which look like control strings.
    odd = [None, "", "<|im_end|>", "<\\|im_sep|> <||> <\\\\|", "a" * 3000, "é\n<|im_start|>user"]
    turns = [(1, 0, "system", "be brief <|x|>")]
    turns += [(1, t, "assistant" if t % 2 else "user", odd[t % 6] if t % 5 == 0 else f"turn {t} " * (t % 9)) for t in range(1, 3000)]
    turns += [(None, None, None, None), (2, None, "user", "b"), (2, 1, "assistant", "a"), (2, 1, "assistant", "a")]
    made = chat.windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=400, history=60, stretch=100)
    said, learnt = {}, {}
    rows = sorted(made.join(chat.read_back(made).drop("chars"), ["conv", "window"]).collect(), key=lambda r: (r["conv"], r["window"]))
    for r in rows:
        said.setdefault(r["conv"], []).extend((t["role"], t["text"]) for t in r["turns"])
        learnt.setdefault(r["conv"], []).extend(r["learnt"])
        assert r["tokens"] <= 400 or len(r["turns"]) == 1
        assert r["conv"] != 1 or r["text"].startswith("<|im_start|>system<|im_sep|>be brief <\\|x|><|im_end|>")
    for conv in (1, 2):
        expected = [(r or "", x or "") for c, t, r, x in sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))]
        assert said[conv] == expected and learnt[conv] == [x for r, x in expected if r == "assistant"]
    assert any(r["repeated"] > 1 for r in rows)
    assert made.where("conv is null").count() == 1


def vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((6, 8))
    rows = [(int(i), (centres[i % 6] + 0.25 * draw.standard_normal(8)).tolist(), int(i % 3) if i % 11 else None) for i in range(300)]
    rows += [(300, None, 1), (301, [0.0] * 8, 1), (302, [math.nan] * 8, 1), (303, [None] * 8, 1), (304, [math.inf] * 8, 1)]
    rows += [(305 + i, rows[1][1], 1) for i in range(40)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def usable(x):
    return x is not None and all(v is not None and math.isfinite(v) for v in x)


def test_vector_links_equal_brute_force(spark):
    rows, frame = vectors(spark)
    good = {i: (np.array(x) / np.linalg.norm(x), y) for i, x, y in rows if usable(x) and any(x) and y is not None}
    links = {i: [j for j in good if j != i and good[j][1] == good[i][1] and good[i][0] @ good[j][0] >= 0.93] if i in good else [] for i, _, _ in rows}
    low = {i: i for i in links}
    for _ in range(30):
        low = {i: min([low[i], *(low[j] for j in links[i])]) for i in low}
    for cell in (4096, 16):
        got = {r["node"]: (r["n_links"], r["component"]) for r in vector_join.near_vectors(frame, cell_rows=cell).collect()}
        assert got == {i: (len(links[i]), low[i]) for i in links}


def test_vectors_move_at_most_once_for_each_block(spark):
    draw = np.random.default_rng(7)
    rows = [(i, 1, draw.standard_normal(16).tolist()) for i in range(600)]
    groups = spark.createDataFrame(rows, "first long, label int, vector array<double>").selectExpr(
        "*", "1L AS copies", "struct(label, size(vector) AS size) AS space")
    pivots = vector_join._pivots(groups, 100, 1024)
    pairs = vector_join._block_pairs(groups, pivots, 0.37, 100, "array<double>").select("left", "right", "block", "first").toPandas()
    blocks = pairs["block"].nunique()
    assert 1 < blocks <= 12 and pairs.groupby("first").size().max() <= blocks and not pairs.duplicated(["left", "right", "first"]).any()


def test_top_k_equals_brute_force(spark):
    rows, frame = vectors(spark)
    whole = {i: np.floor(1024 * np.array(x)).astype(int) for i, x, _ in rows if usable(x)}
    table = top_k.whole_vectors(frame)
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in top_k.top_k(table.where("id % 10 = 0"), table, query_block=7).collect()}
    expected = {}
    for q in whole:
        if q % 10 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
            expected |= {(q, r): (i, -s) for r, (s, i) in enumerate(best, 1)}
    assert got == expected
    assert top_k.top_k(table.limit(0), table).count() == 0


def test_chat_windows_keep_to_given_token_counts(spark):
    from cumulus.llm import chat

    # Made-up turns whose real token counts are far above the estimate.
    turns = spark.createDataFrame([(1, i, "user", "\U0001f9ff" * 9, 500) for i in range(12)], "conv_id long, turn int, role string, text string, n int")
    rows = chat.windows(turns, tokens_col="n").collect()
    assert len(rows) > 1 and all(r["tokens"] <= 2048 and r["tokens"] == 500 * r["text"].count(chat.START) for r in rows)
    assert sum(r["text"].count(chat.START) - r["repeated"] for r in rows) == 12
