"""Corpus operators against brute force, exact round trips and held-out rows."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
import support
from fraudlake.llm import queries as Q
from fraudlake.llm import (main_text, packing, quality_rules, simhash, spot_signatures, substring_dedup, token_files,
                           toxicity, trie_bpe, url_rules)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng, n):
    """Made-up words with common ones between them."""
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else
                    "".join(rng.choices("abdeiklmnorst", k=rng.randint(2, 9))) for _ in range(n))


def sample_texts():
    """Invented texts: prose, copies, a shared passage, runs, symbols, odd white space, empty and missing ones."""
    rng = random.Random(5)
    passage = prose(rng, 70)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(20)]
    texts += [texts[3], texts[3], prose(rng, 30) + " " + passage + "\n" + prose(rng, 9), passage + " end",
              prose(rng, 12) + "\n" + passage, "la " * 400, "la " * 90 + "x", "a b " * 60, None, "", " \n\t ", "One.",
              "é É ﬁ 日本語 😀 12345 ¼", "x\x1cy\xa0z", "  two  spaces   three ", "<|endoftext|>x <|startoftext|>",
              "a\n\na\nb\na", prose(rng, 9000), "it's we'll I'M don't", "a***  b%%% c&&& | d"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i - 5, t, "en", "s", 0) for i, t in enumerate(sample_texts())]
    return spark.createDataFrame(rows, DOCS).withColumn("score", F.lit(1)).withColumn("length", F.lit("own")).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_document_statistics(docs, texts, empty):
    for r in quality_rules.document_statistics(docs).collect():
        words = words_of(texts[r.doc_id])
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in texts[r.doc_id].split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])),
            len(lines) - len(set(lines)), len(repeated))
    assert quality_rules.document_statistics(empty).count() == 0


def test_quality_rules_find_planted_thresholds(spark):
    rng = random.Random(1)
    rows = [(i, *[float(i % 2 and f == "symbol_share") * 0.3 + rng.random() * 0.1 for f in quality_rules.FEATURES],
             1 - i % 2) for i in range(600)]
    df = spark.createDataFrame(rows, ["doc_id", *quality_rules.FEATURES, "good"])
    rules = quality_rules.learn_rules(df)
    assert [c.feature for r in rules for c in r] == ["symbol_share"]
    assert df.where(quality_rules.keeps(rules) != (F.col("good") == 1)).count() == 0


def test_quality_without_labels_keeps_by_base_checks(docs, spark):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    rows = quality_rules.judge_quality(docs, labels).collect()
    assert len(rows) == docs.count() and all(r.kept != r.base_failed for r in rows)


def test_packing_places_every_token(docs, texts, empty):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(WORD_FILE).encode
    placed, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, WORD_FILE, capacity=512).collect():
        placed[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = np.array([*encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert [(r.start, r.length, r.ids_crc32) for r in sorted(placed[doc_id], key=lambda r: r.piece)] == [
            (a, len(ids[a:a + 512]), zlib.crc32(ids[a:a + 512])) for a in range(0, len(ids), 512)]
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    assert packing.pack_documents(empty, WORD_FILE).count() == 0


def test_packing_exchange_and_bound(spark):
    rng = random.Random(2)
    lengths = [rng.randint(1, 60) for _ in range(900)] + [60] * 40
    df = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = packing.pack(df, 100, partition_pieces=100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(940))
    assert len({r.sequence_id for r in rows}) <= packing.lower_bound(np.array(lengths), 100) * 1.03 + 1
    assert packing.lower_bound(np.array([60] * 7), 100) == 7
    assert packing.lower_bound(np.array([34] * 6), 100) == 3


@pytest.mark.parametrize("rounds", [1, 2])
def test_packing_keeps_all_pieces_of_the_last_round(spark, monkeypatch, rounds):
    monkeypatch.setattr(packing, "ROUNDS", rounds)
    df = spark.createDataFrame([(i, 0, 1 + i * 7 % 60) for i in range(900)], "doc_id long, piece int, length long")
    assert sorted(r.doc_id for r in packing.pack(df, 100, partition_pieces=100).collect()) == list(range(900))


@pytest.mark.parametrize("width", [1, 7, 16, 17, 20, 32])
def test_bit_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001).astype("<u4")
    stored = token_files.pack(ids, width)
    assert len(stored) == -(-1001 * width // 8)
    for start, count in ((0, 1001), (13, 1), (500, 77), (1001, 0)):
        assert (token_files.unpack(stored, width, start, count) == ids[start:start + count]).all()


def test_token_files(spark, docs, texts, empty, tmp_dir):
    from tokenizers import Tokenizer

    encode, at = Tokenizer.from_file(BYTE_FILE).encode, 0
    token_files.write_token_files(docs, f"{tmp_dir}/full", BYTE_FILE)
    found = {r.doc_id: r for r in token_files.read_token_digests(spark, f"{tmp_dir}/full").collect()}
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert tuple(found[doc_id]) == (doc_id, at, len(ids), zlib.crc32(ids))
        at += len(ids)
    token_files.write_token_files(empty, f"{tmp_dir}/none", BYTE_FILE)
    assert token_files.read_token_digests(spark, f"{tmp_dir}/none").count() == 0


def test_trie_encoding_equals_library(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORD_FILE)
    for r in trie_bpe.encode_decode(docs, WORD_FILE).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_edit_likeness(docs, texts, empty):
    found = {r.doc_id: r for r in spot_signatures.edit_likeness(docs).collect()}
    order, of_text = sorted(texts), {}
    for at, doc_id in enumerate(order):
        text, after, r = texts[doc_id], texts[order[(at + 1) % len(order)]], found[doc_id]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert of_text.setdefault(text, r.fingerprint) == r.fingerprint
        a, b, c = spot_signatures.signatures([text, edited, after])
        assert (r.near_edited, r.near_next) == (spot_signatures.likeness(a, b), spot_signatures.likeness(a, c))
    assert spot_signatures.edit_likeness(empty).count() == 0


def test_signatures_cover_text_without_common_words():
    rng = random.Random(6)
    words = ["".join(rng.choices("bdklmnorst", k=7)) for _ in range(120)]
    mixed = [*words[:40], "the", *words[40:43], "of", *words[43:]]
    for text in (words, mixed):
        whole, *changed = spot_signatures.signatures(
            [" ".join(text), *(" ".join([*text[:i], "other", *text[i + 1:]]) for i in range(len(text)))])
        assert all(0.85 < spot_signatures.likeness(whole, c) < 1 for c in changed)
    whole, edited, longer = spot_signatures.signatures([" ".join(x) for x in (words, words[:90], ["new", *words])])
    assert spot_signatures.likeness(whole, edited) > 0.65 and spot_signatures.likeness(whole, longer) > 0.9


@pytest.mark.parametrize("least", [0.3, 0.7])
def test_like_fingerprints_match_brute_force(spark, docs, texts, empty, least):
    words = prose(random.Random(8), 300).split()
    parts = [" ".join(words[a:b]) for a in (0, 40) for b in range(45, 300, 15)]
    more = spark.createDataFrame([(t,) for t in parts], "text string")
    sets = {spot_signatures.digest(s): s for s in spot_signatures.signatures([*texts.values(), *parts]) if len(s)}
    expected = {(a, b): x for a in sets for b in sets
                if a < b and (x := spot_signatures.likeness(sets[a], sets[b], 0)) >= least}
    rows = spot_signatures.like_fingerprints(docs.select("text").unionByName(more), least).collect()
    assert len(rows) == len(expected) > 50 and {(r.fingerprint, r.other): r.likeness for r in rows} == expected
    assert spot_signatures.like_fingerprints(empty, least).count() == 0


def test_url_rules_keep_any_input_column(spark):
    names = ["best", "_rest", "_host", "row", "short", "digest", "expression", "host"]
    urls = spark.createDataFrame([("http://a.org/x", *names)], ["url", *names])
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    row = url_rules.judge_urls(urls, rules).first().asDict()
    assert row == {"url": "http://a.org/x"} | {n: n for n in names[:-1]} | {
        "host": "a.org", "path": "/x", "rule": "org/", "verdict": "block"}
    assert url_rules.judge_urls(urls.limit(0), rules).count() == 0


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("com", "", "block")]
    urls = ["http://A.org/x?q", "http://www.a.org/xyz", "http://b.a.org/x/y#z", "http://ba.org/x", "http://a.org",
            "ftp://q.com:80/", "https://com", "a.org/x", "", None, "http://net/x", "http://a.org/x?q", "http://a.org/x?q"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("own"))
    for limit in (0, 10):
        got = url_rules.judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string"),
                                   broadcast_rules=limit).orderBy("page_id").collect()
        assert [(r.rule, r.verdict) for r in got] == [
            ("a.org/x", "block"), ("a.org/x", "block"), ("a.org/x/y", "allow"), ("org/", "allow"), (None, "allow"),
            (None, "allow"), ("com", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
            ("a.org/x", "block"), ("a.org/x", "block")]
        assert (got[0].host, got[0].path, got[5].host) == ("a.org", "/x", "q.com:80")


def labelled(spark, n, insult):
    """Invented labelled texts: an insult makes a text toxic, and so, by biased labels, do some group mentions."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        toxic, group = i % 3 == 0, rng.random()
        text = prose(rng, 40) + (f" {insult}" if toxic and group < 0.8 else "")
        rows.append((i, text + (" women" if (group > 0.6 if toxic else group > 0.95) else ""), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_ignores_group_mentions(spark):
    train = labelled(spark, 600, "scoundrel")
    model = toxicity.fit_toxicity(train, train)
    tests = spark.createDataFrame([("a calm remark on women",), ("a calm remark on men",), ("you scoundrel",), (None,), ("",)],
                                  "text string")
    women, men, insult, missing, blank = (r[0] for r in tests.select(toxicity.toxicity_score(model)).collect())
    plain = toxicity.fit_toxicity(train, train, terms=())
    biased = next(plain.scores(["a calm remark on women"])) - next(plain.scores(["a calm remark on men"]))
    assert insult > 0.7 > women and missing == blank < 0.7
    assert abs(women - men) < 0.5 * biased


def test_rejection_cut_weighs_misses_against_false_alarms():
    # invented features: 0 in all toxic texts and a few clean ones, 1 in clean texts only
    rows = [[0]] * 40 + [[0]] * 10 + [[1]] * 150
    toxic = np.array([1.0] * 40 + [0.0] * 160)
    cut = toxicity.rejection_cut([[*r, 2 + i % 7] for i, r in enumerate(rows)], toxic, [], 9)
    weights, bias = toxicity.fit_logistic(rows, toxic, [], 9)
    assert bias + weights[1] < cut < bias + weights[0]


def test_held_out_toxic_documents_are_found(spark):
    folder = support.data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = Q.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count()
    count = {(r["toxic"], r["predicted"]): r["count"] for r in found.collect()}
    assert count[1, 1] >= 0.85 * (count[1, 1] + count.get((1, 0), 0))
    assert count.get((0, 1), 0) <= 0.02 * count[0, 0]


def test_near_duplicates_match_brute_force(docs, texts, empty):
    def fingerprint(text):
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bucket_rows", [20, 50_000])
def test_trie_links_connect_what_brute_force_connects(spark, bucket_rows):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for base in list(prints)[:12]:
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(12)}
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")

    def groups(links):
        parent = {p: p for p in prints}
        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in links:
            parent[find(a)] = find(b)
        return {frozenset(q for q in prints if find(q) == find(p)) for p in prints}

    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.fingerprint_links(df, 4, bucket_rows).collect()]
    assert all((a ^ b).bit_count() <= 64 for a, b in links)
    assert groups(links) == groups([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4])


def test_main_text():
    page = """<html><head><title>t</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, many of them, all day long, on every page.</div>
    <div class="content"><h1>Title &amp; more</h1><p>First   part, with <b>bold</b> and <a href=x>a link</a>.<p>Second
    part,<br>short.</p><script>var p = "<p>no</p>";</script><div class=ad>Buy this, now</div><blockquote>Quoted</blockquote></div>
    <aside>More</aside><section id="comments"><p>I like it, really, very, very much, thank you.</p></section>
    <form><p>Sign up, please</p></form><footer>&copy; us</footer></body></html>"""
    assert main_text.main_text(page) == ("Title & more\n\nFirst part, with bold and a link.\n\nSecond part, short.\n\nQuoted")
    assert [main_text.main_text(x) for x in ("", "<p>", "plain", "<p>a<", "<!-- x")] == ["", "", "plain", "a<", ""]


@pytest.mark.parametrize("container", ["article", "main", "div class=content"])
def test_main_text_keeps_short_sections(container):
    long, short = "word, " * 2 + "word " * 58, "A short closing section without any comma but with a few words to read."
    page = (f"<body><nav>Menu</nav><{container}><div><div><div><section>{f'<p>{long}</p>' * 60}</section></div></div></div>"
            f"<div class=ad>Buy</div><section><h2>End</h2><div>{short}</div></section><section><ul><li>Last</li></ul></section>"
            f"</{container.split()[0]}><div>Imprint</div></body>")
    assert main_text.main_text(page).split("\n\n") == [long.strip()] * 60 + ["End", short, "Last"]


ARTICLE = "<h1>Title</h1>" + "<p>A long paragraph, with commas, and more words than others have.</p>" * 5


@pytest.mark.parametrize("page, more", [
    (f"<article>{ARTICLE}</article><div>Imprint</div><span>Loose</span>", []),
    (f"<article>{ARTICLE}<div class='post-navigation'>Next</div><div class=main-menu>Menu</div><div id=content-sidebar>Side"
     "</div><ul class='entry-related list'><li>Other</li></ul><div class=ad-slot>Buy</div></article>", []),
    (f"<article class='main-content has-sidebar'>{ARTICLE}<section class=related-work>Work</section>"
     "<p class=notice-period>Notice</p></article>", ["Work", "Notice"]),
    (f"<article>{ARTICLE}<p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x{{=}}1</annotation></math> hold.</p></article>",
     ["Let x=1 hold."]),
    (f"<form id=page><nav>Menu</nav><article>{ARTICLE}</article></form><form><p>Sign up</p></form>", []),
])
def test_main_text_ends_with_the_article(page, more):
    found = main_text.main_text(f"<body>{page}</body>").split("\n\n")
    assert (found[0], found[6:]) == ("Title", more)


@pytest.mark.parametrize("part", ["<a ", "<b>", "<div></i>", "<form>", '<a "', "<!", "<p><a '\">", "<li><hr>"])
def test_main_text_of_long_broken_pages(part):
    start = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)) + "end>")
    assert time.process_time() - start < 20


def test_extract_keeps_every_page(spark):
    rows = [(1, "u", "<p>a</p>"), (1, "u", "<p>a</p>"), (2, None, None)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == [(1, "a", 1), (1, "a", 1), (2, "", 0)]


def test_repeated_passages_match_brute_force(docs, texts, empty):
    got = {r.doc_id: r for r in substring_dedup.repeated_passages(docs).collect()}
    seen = set()
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        cut = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        rest = " ".join(w for j, w in enumerate(words) if j not in cut)
        r = got[doc_id]
        assert (r.n_words, r.n_removed) == (len(words), len(cut))
        assert r.kept == rest if cut else r.sha256 == hashlib.sha256(rest.encode()).hexdigest()
    assert substring_dedup.repeated_passages(empty).count() == 0


def test_pipeline_runs_stage_by_stage(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = kept.columns, kept.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder).cache()
        assert kept.columns == columns and 0 < kept.count() <= before, name
        before = kept.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in kept.select("doc_id").collect()}


def test_passages_of_different_texts_under_one_id(spark):
    rng = random.Random(9)
    passage, own = prose(rng, 60), [prose(rng, 20) for _ in range(3)]
    rows = [(1, passage, "x", 1), (2, f"{own[0]} {passage}", "x", 1), (2, f"{passage} {own[1]}", "x", 1), (2, own[2], "x", 1),
            (2, own[2], "x", 1), (3, passage, "x", 1), (4, None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_chars long")
    left = substring_dedup.remove_repeated_passages(docs, window=50)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == sorted(
        [(1, passage), (2, own[0]), (2, own[1]), (2, own[2]), (2, own[2]), (3, ""), (4, "")])
