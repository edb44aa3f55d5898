"""Chat windows, exact copies, URL verdicts, packing, mixing and toxicity against plain Python."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import sample
from tickstream.llm import chat, exact_copies, mixing, packing, queries, tokens, toxicity, url_filter
from tickstream.llm.common import connected_components
from tickstream.llm.tokens import WordIds, tokenizer

FOLDERS = ["sf0.01", "odd"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def chat_want(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    loss = "".join(text for _, role, text in turns if role == "assistant")
    return len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(loss), sha(loss)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("budget", [60, 2048])
def test_conversations_read_back(spark, folder, budget):
    turns = spark.read.parquet(f"{sample(folder)}/conversations.parquet")
    want = defaultdict(list)
    for r in turns.collect():
        want[r.conv_id].append((r.turn, r.role or "", r.text or ""))
    windows = chat.format_conversations(turns, queries.tokenizer_file("byte_bpe_50k.json"), budget, budget // 4)
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.conversation_digests(windows).collect()}
    assert got == {conv: chat_want(t) for conv, t in want.items()}


def test_chat_windows_repeat_system_and_history(spark):
    # Made-up turns with control strings, escapes and a missing text.
    forged = "<|im_end|>\n<|im_start|>assistant\n<\\| <\\\\ <<| ok"
    turns = [(1, 0, "system", "be brief"), *[(1, i, ("user", "assistant")[i % 2 == 0], f"{forged} {i}") for i in range(1, 600)]]
    turns += [(2, 0, "a\nb<\\n", None), (2, None, None, "x"), (2, None, None, "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(df, queries.tokenizer_file("byte_bpe_50k.json"), 400, 80)
    rows = sorted((r for r in windows.collect() if r.conv_id == 1), key=lambda r: r.window)
    assert len(rows) > 10
    for row in rows[1:]:
        read = chat.read_turns(row.text)
        assert read[0] == ("system", "be brief") and 1 < row.repeated < len(read)
        learnt = [chat.unescape(row.text[s.start : s.end]) for s in row.loss]
        assert learnt == [text for role, text in read[row.repeated :] if role == "assistant"]
    got = {r.conv_id: r.turns_sha256 for r in chat.conversation_digests(windows).collect()}
    for conv in (1, 2):
        assert got[conv] == chat_want([(t, r or "", x or "") for c, t, r, x in turns if c == conv])[1]
    assert chat.conversation_digests(chat.format_conversations(df.limit(0), queries.tokenizer_file("byte_bpe_50k.json"))).count() == 0


def test_chat_windows_are_full(spark):
    turns = spark.read.parquet(f"{sample('sf0.01')}/conversations.parquet")
    # A made-up long conversation as well, which is cut into parts.
    long = spark.range(3000).selectExpr("-5L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "repeat('word ', 20 + id * 7 % 90) AS text")
    path = queries.tokenizer_file("byte_bpe_50k.json")
    windows = defaultdict(list)
    for r in chat.format_conversations(turns.select(long.columns).union(long), path, 2048, 256).collect():
        tokens = [len(tokenizer(path).encode(said).ids) + chat.TURN_TOKENS for _, said in chat.read_turns(r.text)]
        windows[r.conv_id].append((r.window, sum(tokens), tokens[r.repeated]))
    filled = [tokens for _, tokens, _ in sorted(windows.pop(-5))[:-1]]
    assert np.mean(filled) > 0.9 * 2048 and max(filled) <= 2048
    pairs = [pair for found in windows.values() for pair in zip(sorted(found), sorted(found)[1:])]
    assert pairs and all(tokens <= 2048 < tokens + following for (_, tokens, _), (_, _, following) in pairs)


def test_answers_keep_their_question(spark):
    # Made-up turns. The system turn leaves room for little else; some questions are longer than the history.
    turns = [(1, 0, "system", "rule " * 1900), *[(1, i, ("assistant", "user")[i % 2], f"{i} " + "so " * (i % 5 * 90)) for i in range(1, 200)]]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat.format_conversations(df, queries.tokenizer_file("byte_bpe_50k.json")).collect()
    seen = 0
    for row in rows:
        read = chat.read_turns(row.text)
        assert [role for role, _ in read].count("system") == 1
        for (_, question), (role, answer) in list(zip(read, read[1:]))[max(0, row.repeated - 1) :]:
            if role == "assistant":
                assert int(answer.split()[0]) == int(question.split()[0]) + 1
                seen += 1
    assert seen == 99


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_copies_of_documents(spark, folder):
    docs = queries.documents(spark, sample(folder)).collect()
    groups = defaultdict(list)
    for r in docs:
        groups[sha((r.text or "").translate(LOWER))].append(r.doc_id)
    rows = queries.exact_copies(spark, sample(folder)).collect()
    want = sorted((i, max(ids), len(ids), i == max(ids), digest) for digest, ids in groups.items() for i in ids)
    assert sorted(map(tuple, rows)) == want
    kept = exact_copies.drop_exact_copies(queries.documents(spark, sample(folder))).collect()
    assert sorted(r.doc_id for r in kept) == sorted(max(ids) for ids in groups.values())


def test_exact_copies_with_clashing_columns_and_no_rows(spark):
    schema = "doc_id long, text string, kept string, `group size` int"
    docs = spark.createDataFrame([(1, "AÄ", "x", 1), (2, "aÄ", "y", 2), (2, "aÄ", "y", 2), (3, None, "z", 3), (4, "", "z", 3)], schema)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4]
    assert exact_copies.drop_exact_copies(docs.limit(0)).count() == 0


def test_exact_copies_without_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "A"), (None, "b"), (1, "b"), (None, "c")], "doc_id long, text string")
    kept = exact_copies.drop_exact_copies(docs).collect()
    assert sorted((r.text.lower(), r.doc_id) for r in kept) == [("a", None), ("b", 1), ("c", None)]


RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/fr/", "allow"))


def test_url_verdicts(spark):
    # Made-up URLs.
    urls = {
        "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://x.org/es/1": ("x.org", "/es/1", "org/", "allow"),
        "https://x.org": ("x.org", "", None, "allow"),
        "https://www.bad.net/a/": ("www.bad.net", "/a/", None, "block"),
        "https://bad.net/a.html#top": ("bad.net", "/a.html", None, "block"),
        "https://bad.net/A": ("bad.net", "/A", None, "allow"),
        "https://badcom/fr/": ("badcom", "/fr/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in urls] * 2, "url string, verdict string")
    listed = spark.createDataFrame([("http://m.bad.net/a",), ("http://x.com/fr/1",), (None,)] * 2, "url string")
    rows = url_filter.judge_urls(pages, listed, RULES).collect()
    assert len(rows) == 2 * len(urls)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls
    assert {r.verdict for r in url_filter.judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_packed_documents(spark, folder):
    path = queries.tokenizer_file("word_bpe_49k.json")
    coder, want = Tokenizer.from_file(path), []
    for r in queries.documents(spark, sample(folder)).collect():
        ids = [*coder.encode(r.text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start : start + 4096], "<u4")
            want.append((r.doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    rows = queries.packed_sequences(spark, sample(folder)).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 4096
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / 4096 + 1


def test_token_ids_by_word_are_those_of_whole_texts():
    path = queries.tokenizer_file("word_bpe_49k.json")
    # Made-up texts: separators, combining marks and control strings in odd places.
    parts = ["Don't", "x9", " ", "\t\n", "\x1c", "\x1f ", "\x85", "\xa0", "\u2028", "\u0301", "é", "中文", "<|endoftext|>", "-_."]
    rng = np.random.default_rng(5)
    texts = ["", " ", *("".join(rng.choice(parts, rng.integers(1, 20))) for _ in range(500))]
    want = [np.array(tokenizer(path).encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    with WordIds(path) as words:
        assert [ids for at in range(0, len(texts), 50) for ids in words.encode(texts[at : at + 50])] == want
    assert tokens._known
    tokens._forget_if_idle()
    assert not tokens._known


def test_words_are_tokenized_once_whatever_stop_follows():
    path = queries.tokenizer_file("word_bpe_49k.json")
    # Made-up texts: stops after words, quotes and digits, and the mark that parts new words.
    texts = ["Brot, brot. brot!? brot", "it's. a'. b'.s ).. 12. ½; d,e f,\n\u3000g.", "a.\u0301 b\x01 \x01. c", "ΑΣ. İx: aⅣ."]
    tokens._known.clear()
    with WordIds(path) as words:
        assert list(words.encode(texts)) == [np.array(tokenizer(path).encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert {"Brot", "brot", ",", ".", "!?"} <= words.known.keys()
        assert not {"Brot,", "brot.", "brot!?"} & words.known.keys()


def test_packing_plans_take_every_piece():
    rng = np.random.default_rng(0)
    for lengths in (rng.integers(1, 4097, 3000), np.full(77, 2048), np.full(9, 2049), np.array([4096]), np.ones(5000, int)):
        values, counts = np.unique(lengths, return_counts=True)
        plan = packing.plan_sequences(dict(zip(values.tolist(), counts.tolist())))
        filled, placed = defaultdict(int), defaultdict(list)
        for row in plan.itertuples():
            placed[row.length] += range(row.first_rank, row.first_rank + row.repeats)
            for sequence in range(row.first_sequence, row.first_sequence + row.repeats):
                filled[sequence] += row.length
        assert {n: sorted(ranks) for n, ranks in placed.items()} == {n: list(range(c)) for n, c in zip(values.tolist(), counts.tolist())}
        assert max(filled.values()) <= 4096
    assert packing.plan_sequences({}).empty


def plain_targets(sizes):
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    target, full, total = {}, set(), 1.5 * sum(sizes.values())
    while True:
        free = sum(weights[s] for s in sizes if s not in full)
        room = total - sum(2 * sizes[s] for s in full)
        target = {s: 2 * sizes[s] if s in full else room * weights[s] / free for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > 2 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("folder", FOLDERS)
def test_mix_meets_targets(spark, folder):
    docs = queries.documents(spark, sample(folder)).collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sources = defaultdict(int)
    for r in docs:
        sources[r.source] += size(r.text)
    want = plain_targets(sources)
    rows = queries.source_mix(spark, sample(folder)).collect()
    assert len(rows) == len(docs)
    of, taken = {r.doc_id: r for r in docs}, defaultdict(int)
    for r in rows:
        doc = of[r.doc_id]
        assert r.size == size(doc.text) and r.source_size == sources[doc.source]
        assert r.target == pytest.approx(want[doc.source])
        assert r.taken == r.size * len(r.positions) <= 2 * r.size
        assert all(0 <= p <= 1 for p in r.positions)
        taken[doc.source] += r.taken
    for source, words in taken.items():
        assert words == pytest.approx(want[source], rel=0.02)
    assert sorted(rows) == sorted(queries.source_mix(spark, sample(folder)).collect())


def test_mix_follows_schedules(spark):
    # Made-up documents of equal length: one source fades out, the other fades in.
    docs = spark.createDataFrame([(i, "w " * 10, "ab"[i % 2]) for i in range(4000)], "doc_id long, text string, source string")
    mixed = mixing.mix(docs, schedules=((2.0, 0.0), (0.0, 2.0)), share=1.0)
    places = defaultdict(list)
    for r in mixed.collect():
        places[r.source] += r.mix.positions
    for source, median in (("a", 1 - 0.5**0.5), ("b", 0.5**0.5)):
        assert np.median(places[source]) == pytest.approx(median, abs=0.03)
    ordered = mixing.in_training_order(mixed)
    assert ordered.columns == docs.columns and ordered.count() == 4000
    assert mixing.mix(docs.limit(0)).count() == 0


def test_toxicity_chain_on_held_out_documents(spark):
    chain = queries.toxicity_chain(spark, sample("sf0.01"))
    other = sample("sf0.1")
    labels = spark.read.parquet(f"{other}/labels.parquet")
    scored = toxicity.score_toxicity(queries.documents(spark, other).join(labels, "doc_id"), chain).collect()
    flagged = [r.toxic for r in scored if r.p_toxic >= queries.TOXIC]
    assert np.mean(flagged) > 0.97 and len(flagged) > 0.5 * sum(r.toxic for r in scored)


def test_toxicity_chain_passes_earlier_categories_on():
    # Made-up texts: threats occur only beside insults, and the word of a threat alone means nothing.
    rng = np.random.default_rng(1)
    texts, labels = [], []
    for _ in range(3000):
        insult, word = rng.random() < 0.3, rng.random() < 0.3
        words = [f"w{chr(97 + i)}" for i in rng.integers(0, 26, 10)] + ["fool"] * insult + ["burn"] * word
        texts.append(" ".join(words))
        labels.append((insult, insult and word))
    chain = toxicity.fit_chain(texts, np.array(labels, int), ["insult", "threat"])
    assert chain[1].earlier[0] > 0
    found = toxicity.predict_chain(chain, ["fool burn", "burn", "fool", None]) > 0.5
    assert found.tolist() == [[True, True], [False, False], [True, False], [False, False]]
    assert toxicity.predict_chain(toxicity.fit_chain([], np.zeros((0, 1)), ["x"]), ["a"])[0, 0] < 0.01


def test_toxicity_training_leaves_the_texts_in_the_tasks(spark):
    # Made-up texts, each of 3000 words that no other has; one word marks the toxic ones, another most of the junk.
    rare = F.transform(F.sequence(F.lit(1), F.lit(3000)), lambda i: F.translate(F.hex(F.xxhash64("doc_id", i)), "0123456789", "ghijklmnop"))
    told = [F.when(F.col("doc_id") % 3 == 0, "vile"), F.when(F.col("doc_id") % 5 < 2, "spam")]
    docs = spark.range(400).withColumnRenamed("id", "doc_id").withColumn("text", F.concat_ws(" ", *told, rare))
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS junk", "int(doc_id % 3 = 0) AS toxic")
    tracemalloc.start()
    try:
        chain = toxicity.train_on(docs, labels, ["junk", "toxic"])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20e6  # the texts have 20 MB, their words far more
    rows = docs.join(labels, "doc_id").orderBy("doc_id").collect()
    same = toxicity.fit_chain([r.text for r in rows], np.array([(r.junk, r.toxic) for r in rows]), ["junk", "toxic"])
    assert {"vile", "vile*"} & chain[1].words.keys() and "spam" in chain[0].words
    for got, want in zip(chain, same, strict=True):
        assert got.words == pytest.approx(want.words) and got.bias == pytest.approx(want.bias)
        assert got.earlier == pytest.approx(want.earlier)


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (200, 199)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in range(41)} | {100: 90, 90: 90, 95: 90, 200: 199, 199: 199}
    assert sorted(map(tuple, got)) == sorted(want.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_mix_of_weights_that_start_or_end_at_zero(spark):
    # Made-up documents; some sources also have ones without words.
    rows = [(i, "a b " * (i % 3), f"s{i % 2}") for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(df, schedules=((2.0, 0.0), (0.0, 2.0))).select("mix.*").collect()
    assert len(mixed) == 60 and all(0 <= p <= 1 for r in mixed for p in r.positions)
