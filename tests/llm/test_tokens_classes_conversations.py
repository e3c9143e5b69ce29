"""Tokenizer alignment, the class model and conversation repair against plain versions."""

import heapq
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudlake.llm import alignment, class_model, conversation_repair
from fraudlake.llm.token_ids import byte_characters

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# made-up texts with odd white space, copies, special tokens' strings, U+2581, empty and missing ones
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "  two  spaces ", "a\nb\tc\r\n", "é 日本語 😀 ﬁ ¼", "x▁y",
         "<|endoftext|> </s>", "", None, " ", "unbelievably antidisestablishmentarian 12345", "la " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string")


def plain_links(text):
    """(groups, links) of one text by walking along both token lists."""
    side_a, side_b = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    side_a.encode_special_tokens = True
    byte_of = {c: b for b, c in byte_characters().items()}
    a = side_a.encode(" " + text, add_special_tokens=False).ids
    b = side_b.encode(text)
    spelled = [[bytes(byte_of[c] for c in side_a.id_to_token(i)) for i in a],
               [bytes([int(side_b.id_to_piece(i)[3:5], 16)]) if side_b.is_byte(i)
                else side_b.id_to_piece(i).replace("▁", " ").encode() for i in b]]
    if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
        return [], []
    owner = [[i for i, token in enumerate(s) for _ in token] for s in spelled]
    links = list(dict.fromkeys(zip(*owner)))
    groups, own = [], ([], [])
    for at, (i, j) in enumerate(links):
        own[0].extend([i] if i not in own[0] else [])
        own[1].extend([j] if j not in own[1] else [])
        if at + 1 == len(links) or (links[at + 1][0] > i and links[at + 1][1] > j):
            groups.append(",".join(str(a[x]) for x in own[0]) + "|" + ",".join(str(b[x]) for x in own[1]))
            own = ([], [])
    return groups, [(a[i], b[j]) for i, j in links]


@pytest.mark.parametrize("shared", [1, alignment.SHARED_PAIRS])
def test_alignment_equals_a_walk_along_both_lists(docs, shared):
    aligned = alignment.align_texts(docs, BYTE_FILE, PIECE_FILE)
    expected = {i * 3: plain_links((t or "")[:600]) for i, t in enumerate(TEXTS)}
    short = alignment.align_texts(docs.withColumn("text", F.substring("text", 1, 600)), BYTE_FILE, PIECE_FILE)
    assert {r.doc_id: r.groups for r in short.collect()} == {d: ";".join(g) for d, (g, _) in expected.items()}
    docs_with = Counter(pair for _, links in expected.values() for pair in set(links))
    most = Counter()
    for (a, _), n in docs_with.items():
        most[a] = max(most[a], n)
    found = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in alignment.count_links(short, shared).collect()}
    assert found == {d: (len(links), sum(docs_with[x] == most[x[0]] for x in links), sum(docs_with[x] for x in links))
                     for d, (_, links) in expected.items()}
    assert aligned.count() == len(TEXTS) and alignment.count_links(aligned.limit(0)).count() == 0


def test_class_model_is_a_distribution_and_beats_single_words(spark):
    rng = random.Random(3)
    # two made-up languages that never mix in a text: classes tell them apart
    languages = [["".join(rng.choices(letters, k=4)) for _ in range(60)] for letters in ("abcde", "vwxyz")]
    texts = [" ".join(rng.choices(languages[i % 2], k=40)) for i in range(400)] + [None, "", " \n", "NEW Abc"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = class_model.train(docs.where("doc_id < 300"), n_classes=8, rounds=8)
    counts = Counter(w for t in texts[:300] for w in [*t.split(), ""])
    assert (model.n_tokens, model.n_words) == (sum(counts.values()), len(counts))
    total = model.n_tokens + model.n_words + 1
    rows = {r.doc_id: r for r in class_model.score(model, docs).collect()}
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), ""]
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(w in counts for w in words))
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words))
    assert sum(rows[i].score for i in range(300, 400)) > 0.9 * sum(rows[i].base_score for i in range(300, 400))
    # after any class, all known words and the unknown one add up to 1
    size = np.bincount(model.classes[model.lexicon.word_items], model.lexicon.counts - model.discount, 8)
    assert (10 ** model.member) @ size + 10 ** model.unknown == pytest.approx(np.ones(8))


def test_class_model_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = class_model.score(class_model.train(docs.limit(0)), docs).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
    assert class_model.score(class_model.train(docs), docs.limit(0)).count() == 0


def plain_repair(turns):
    """Cost and edits of the least repair by a search over growing costs."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i > len(turns):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        following = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 5, edits + "I", i, following))
        if i == len(turns):
            if state in ("", "a"):
                heapq.heappush(heap, (cost, edits, i + 1, state))
            continue
        heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state))
        letter = turns[i]
        if not letter.isdigit():
            extra = 5 * letter.isupper()
            if letter.lower() == following or (letter.lower() == "s" and not state):
                heapq.heappush(heap, (cost + extra, edits + "K", i + 1, letter.lower()))
            heapq.heappush(heap, (cost + extra + 1, edits + "R", i + 1, following))


def test_auction_finds_the_least_of_the_cheapest_repairs():
    rng = random.Random(7)
    for _ in range(400):
        turns = "".join(rng.choices("suaxSUAX0123uauaua", k=rng.randint(1, 14)))
        cuts = sorted(rng.sample(range(1, len(turns)), min(len(turns) - 1, rng.randint(0, 3)))) if len(turns) > 1 else []
        parts = [turns[a:b] for a, b in zip([0, *cuts], [*cuts, len(turns)])]
        assert conversation_repair.join_stretches(parts) == plain_repair(turns), turns


def test_conversations_are_repaired(spark):
    # made-up chat turns
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 5, "user", "Why?"),
            (2, None, "assistant", "Broken off"), (2, 0, None, None), (3, 0, "system", "Be kind."), (3, 1, "user", " \t"),
            (None, 0, "user", "Lost.")]
    rows += [(4, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(300)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x"))
    report, plan = conversation_repair.plan_repairs(turns)
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == {
        1: (3, 0, 1, 0, 1, 4, "KKDD"), 2: (0, 1, 0, 1, 1, 4, "DD"), 3: (0, 1, 0, 0, 0, 4, "DD"), 4: (0, 0, 0, 0, 0, 0, "K" * 300)}
    repaired = conversation_repair.repaired_turns(turns, plan)
    kept = [(r.role, r.text) for r in repaired.where("conv_id = 1").orderBy("position").collect()]
    assert kept == [("user", "Hi."), ("assistant", "Hello!")]
    assert {r.conv_id for r in conversation_repair.conversation_digests(repaired).collect()} == {1, 4}
    assert re.fullmatch("[0-9a-f]{64}", conversation_repair.conversation_digests(repaired).first().sha256)
    empty, nothing = conversation_repair.plan_repairs(turns.limit(0))
    assert empty.count() == 0 and conversation_repair.repaired_turns(turns, nothing).count() == 0
