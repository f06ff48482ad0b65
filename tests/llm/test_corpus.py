"""The corpus operators against plain Python, with odd rows, and over empty tables."""

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from topicnet.llm import mixing, neardups, packing, privacy, quality, sharding, tokens, topk, toxicity, urls
from topicnet.llm.common import running_totals
from topicnet.storage import work_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
# Made up: nulls in every column, empty and long texts, repeats, a repeated row and columns named like the operators' own.
TEXTS = [
    PROSE, PROSE.upper(), PROSE + " seventeen", None, "", " \n\t ", "a b c d e f " * 40, "x" * 50_000 + " y",
    "Und&&& *** ### so it goes on and on and on with $$$", "line of words\nline of words\n\nother line", "é ß ü 漢字 😀 a b c d e f g",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, words string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, 1, "r", "w", "z") for i, t in enumerate(TEXTS)]
    rows += [(None, "without an id", None, None, None, None, None, None), rows[2], rows[2]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_running_totals_count_each_group_from_its_start(spark):
    rows = spark.range(200).select(F.col("id"), (F.col("id") % 2).alias("g"))
    found = running_totals(rows, ["id"], F.col("id"), ["g"]).collect()
    assert all(r.before == sum(range(r.g, r.id, 2)) for r in found) and len(found) == 200


def test_quality_counts_equal_plain_python(docs):
    found = quality.judge(docs).select("doc.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept").collect()
    assert len(found) == len(TEXTS) + 3
    for text, *got, kept in found:
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert got == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)]
        assert kept == (len(words) >= 10 and 5 * len(covered) <= len(words))


def test_a_host_that_mostly_fails_loses_its_good_documents(spark):
    rows = [(f"{PROSE} {i}", host) for host in ("good", "fine", "well") for i in range(60)]
    rows += [("too short", "bad")] * 59 + [(PROSE, "bad"), ("short", "new")]
    kept = quality.judge(spark.createDataFrame(rows, "text string, source string")).where("kept")
    assert {r.source: r["count"] for r in kept.groupBy("doc.source").count().collect()} == {"good": 60, "fine": 60, "well": 60}


def test_a_host_that_fails_three_times_as_often_as_others_fails(spark):
    rows = [(PROSE if i % 10 else "too short", f"host{k}") for k in range(20) for i in range(200)]
    rows += [(PROSE if i % 10 > 2 else "too short", "worse") for i in range(200)]
    found = quality.judge(spark.createDataFrame(rows, "text string, source string"))
    rates = {r.source: (r.host_failed, r.host_rate) for r in found.select("doc.source", "host_failed", "host_rate").distinct().collect()}
    assert [host for host, (failed, _) in rates.items() if failed] == ["worse"]
    assert 0.2 < rates["worse"][1] <= 0.3 and all(rates[f"host{k}"][1] < 0.15 for k in range(20))


def test_bucket_bounds_have_the_least_padding():
    lengths = np.array([1, 2, 3, 7, 8, 20, 21, 40])
    counts = np.array([5, 1, 9, 2, 2, 1, 6, 1])

    def padding(bounds):
        return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))

    for k in (1, 2, 3, 8):
        best = min(padding([*inner, 40]) for inner in combinations(lengths[:-1], k - 1))
        assert padding(packing.bucket_bounds(counts, counts * lengths, lengths, k)) == best


def test_batches_respect_the_token_budget(docs):
    found = packing.pack(docs, buckets=3, budget=100).collect()
    assert len(found) == len(TEXTS) + 3
    assert all(r.length == len(WORD.findall(r.doc.text or "")) + 1 <= r.padded for r in found)
    batches = Counter((r.bucket, r.batch, r.padded) for r in found)
    assert all(n == 1 or n * padded <= 100 for (_, _, padded), n in batches.items())


def test_differencing_balances_and_keeps_copies_together(spark, docs):
    weights = [int(w) for w in np.random.default_rng(1).integers(1, 1000, 400)]
    sums = Counter()
    for weight, part in zip(weights, sharding.differencing(weights, 7)):
        sums[part] += weight
    assert len(sums) == 7 and max(sums.values()) - min(sums.values()) <= 2
    found = sharding.shard(docs, 4).collect()
    assert len({(r.doc.text or "", r.shard) for r in found}) == len({r.doc.text or "" for r in found})
    assert all(r.text_crc32 == zlib.crc32((r.doc.text or "").encode()) for r in found)
    for shard in {r.shard for r in found}:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abcd"[i * i % 4]) for i in range(2000)] + [(5000, "w " * 50, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized, taken = mixing.mix(frame)
    words = taken.groupBy("row").agg(F.sum("size").alias("taken"), F.count("*").alias("times"))
    found = sized.join(words, "row", "left").fillna(0).groupBy("source")
    found = found.agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"), F.max("times").alias("times")).collect()
    assert sum(r.target for r in found) == pytest.approx(1.5 * sum(r.size for r in found))
    assert all(abs(r.taken - r.target) <= 50 and r.times <= 2 and r.target <= 2 * r.size for r in found)


def test_personal_data_by_pattern():
    # Made-up values.
    text = "a@b.c_d@e.f x@y 1.2.3.4.5 300.1.1.1 no 4111 1111 1111 1111, +1 (555) 010-9999 or " + "9" * 30_000
    assert [(text[a:b], kind) for a, b, kind in privacy.base_spans(text)] == [
        ("a@b.c", "email"), ("_d@e.f", "email"), ("1.2.3.4", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 010-9999", "phone"),
    ]
    assert privacy.hidden("mail a@b.c now", [{"kind": "email", "start": 5, "end": 10}]) == "mail [email] now"


def test_personal_data_in_texts_made_of_little_else():
    # Made-up values.
    assert privacy.base_spans("0" * 5000 + ".1.1.1") == [(0, 5006, "ip")]
    found = privacy._found(pa.array(["a@b.cd to " * 50_000])).to_pylist()[0]
    assert len(found["base"]) == 50_000 and {term["term"] for term in found["beside"]} == {"to"}


def test_a_term_that_stands_only_beside_one_value_reveals_it(spark):
    # Made-up people and addresses.
    rows = [(i, f"report {i} by zorblatt at jo@mail.example about case{i}") for i in range(8)]
    rows += [(100 + i, f"report {i} about case{i} by staff at office{i}@mail.example") for i in range(200)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("size(terms) > 0").collect()
    assert {r.doc.text[t.start : t.end] for r in found for t in r.terms} == {"zorblatt"} and len(found) == 8


def test_a_term_beside_one_mail_domain_is_hidden_wherever_it_stands(spark):
    # Made-up firm and people; no address comes twice.
    rows = [(i, f"Quonset wrote number{i} from p{i}@quonset.example today") for i in range(9)]
    rows += [(50, "far away " * 40 + "QUONSET, and quonset again"), (51, "quonsets"), (52, None), (53, "")]
    rows += [(100 + i, f"someone wrote number{i} from home today") for i in range(300)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), keep=["doc_id"]).collect()
    texts = dict(rows)
    terms = {r.doc.doc_id: [texts[r.doc.doc_id][t.start : t.end] for t in r.terms] for r in found}
    assert len(found) == len(rows) and {i: t for i, t in terms.items() if t} == {i: ["Quonset"] for i in range(9)} | {50: ["QUONSET", "quonset"]}


def test_top_inner_products_are_exact(spark):
    vectors = np.random.default_rng(3).integers(-4, 5, (300, 6))
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, (900, None), (901, [1, None])], "vec_id long, vector array<long>")
    found = topk.top_inner_products(frame, frame.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    wanted = []
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        wanted += [(q, k + 1, i, scores[i]) for k, i in enumerate([i for i in np.lexsort((range(300), -scores)) if i != q][:5])]
    assert [tuple(r) for r in found] == wanted


def test_special_tokens_in_texts_are_encoded_as_by_the_library():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    texts = ["a  <|endoftext|>  b <|endoftext|>", "<|endoftext|>", "no  such  token ", "<|endoftext", ""]
    wanted = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in tokens.Encoder(file).encode(texts)] == wanted and 2 not in wanted[2]


def test_token_files_hold_the_ids_of_whole_texts(spark, docs):
    path, file = f"{work_root(spark)}/test-tokens", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens.write_token_files(docs, path, file)
    encode = Tokenizer.from_file(file).encode
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    files = spark.read.orc(path)
    assert [r.ids for r in files.orderBy("doc_id").collect()] == [[*encode(t, add_special_tokens=False).ids, 2] for t in texts]
    placed = tokens.token_positions(files).orderBy("start").collect()
    assert [r.start for r in placed] == [sum(r.n_tokens for r in placed[:i]) for i in range(len(placed))]


@pytest.mark.parametrize("blocks", [(2_000, 1_000_000), (3, 60)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(neardups, "BUCKET_BLOCK", blocks[0])
    monkeypatch.setattr(neardups, "CLUSTER_BLOCK", blocks[1])
    rng, texts = np.random.default_rng(5), [None, "", "one", "ONE", "one two"]
    for _ in range(12):
        base = [str(w) for w in rng.integers(0, 500, 60)]
        for changes in (0, 0, 1, 2, 3, 4, 5):
            copy = list(base)
            for place in rng.integers(0, 60, changes):
                copy[place] = "new" + str(rng.integers(1000))
            texts.append(" ".join(copy))
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set() for w in words]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = neardups.group_near_duplicates(frame, size=3, similarity=85).orderBy("doc.doc_id").collect()
    assert [r.component_id for r in found] == group and [r.n_shingles for r in found] == [len(s) for s in sets]
    assert [r.kept for r in found] == [i == g for i, g in enumerate(group)]


def test_pairs_at_a_low_threshold_share_a_band():
    assert neardups.band_shape(85)[1] == 4
    for similarity in (50, 60, 75):
        texts = []
        for i in range(500):
            shared, own = [f"s{i}x{k}" for k in range(2 * similarity)], 100 - similarity
            texts += [" ".join(shared + [f"{side}{i}x{k}" for k in range(own)]) for side in "ab"]
        found = [set(s["bands"].tolist()) for s in neardups.sketch(texts, 1, *neardups.band_shape(similarity))]
        assert all(a & b for a, b in zip(found[::2], found[1::2]))
    with pytest.raises(ValueError):
        neardups.band_shape(5)


def test_longest_rule_wins_and_trees_judge_the_rest(spark):
    addresses = [f"http://a{i}.example.{end}/{lang}/{i}" for i in range(30) for end in ("com", "net", "org") for lang in ("en", "fr")]
    odd = [None, "", "no address", "HTTP://X.COM", "http://WWW.Example.com/en/?q", "http://notexample.com/en/"]
    found = urls.judge_urls(spark.createDataFrame([(a,) for a in addresses + odd], "url string")).collect()
    rules = {r.doc.url: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert rules["http://a1.example.com/en/1"] == ("a1.example.com", "/en/1", "example.com/en/", "block")
    assert rules["http://WWW.Example.com/en/?q"] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert rules["http://notexample.com/en/"][2:] == ("com/", "allow") and rules["no address"][:3] == ("", "", None)
    assert rules["HTTP://X.COM"][:3] == ("x.com", "", None) and all(r.verdict in ("allow", "block") for r in found)


def test_trees_judge_suffixes_without_rules_by_what_others_have_in_common(spark):
    # Made-up addresses. Rules know one suffix well and only blocked pages of another.
    rules = (("com/", "allow"), ("com/bets", "block"), ("net/bets", "block"))
    parts = ("bets", "news", "help")
    rows = [(f"http://h{i}.{end}/{parts[i % 3]}/{i * 37 % 1000}",) for i in range(300) for end in ("com", "net", "org")]
    found = urls.judge_urls(spark.createDataFrame(rows, "url string"), rules=rules).where("rule is null").collect()
    assert len(found) == 500
    assert np.mean([(r.verdict == "block") == r.path.startswith("/bets") for r in found]) > 0.95


def test_toxicity_on_held_out_texts(spark):
    # Made-up words; those that start with "grob" stand for abuse.
    rng = np.random.default_rng(7)
    parts = ["ba", "lo", "mi", "ter", "un", "sol", "ka", "ren"]
    rows = []
    for i in range(1500):
        words = ["".join(rng.choice(parts, 3)) for _ in range(40)]
        if i % 5 == 0:
            words[3:30:9] = ["grob" + str(rng.choice(parts)) for _ in range(3)]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(frame, frame.where("doc_id < 1000").select("doc_id", "toxic")).where("doc.doc_id >= 1000").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc.toxic == 1) for r in scored]) > 0.98


def test_every_labelled_text_takes_part_in_learning(spark, monkeypatch):
    class Found(Exception):
        pass

    def first_stored(df):
        raise Found(df.count())

    monkeypatch.setattr(toxicity, "stored", first_stored)
    docs = spark.range(120_000).selectExpr("id as doc_id", "concat('word', id) as text", "id % 2 as toxic")
    with pytest.raises(Found, match="^120000$"):
        toxicity.score_toxicity(docs, docs.select("doc_id", "toxic"))


def test_letters_in_unseen_contexts_are_judged_by_shorter_ones():
    # Made-up words; "zq" stands for abuse and was seen in two texts only.
    words, texts = ["azqa", "ezqe", "alma", "elme", "olmo"], [(1, 0, 1), (1, 0, 1), (0, 9, 50), (0, 9, 50), (0, 9, 50)]
    runs = [((" " * toxicity.BEFORE + w + " ")[i : i + toxicity.BEFORE + 1], t) for w, t in zip(words, texts) for i in range(len(w) + 1)]
    letters = np.array([[ord(c) for c in run] for run, _ in runs], np.uint32)
    models = toxicity.letter_models(letters, np.array([t for _, t in runs]))
    rare, new, ordinary = toxicity.word_evidence(["azqa", "ozqo", "olmo"], models)
    assert rare > 0 > ordinary and new > ordinary


def test_toxicity_of_rare_words_that_share_a_long_stem(spark):
    # Made-up words; those that start with "renkalomi" stand for abuse. Their letters are as common elsewhere, and no word recurs.
    rng = np.random.default_rng(8)
    parts = ["ba", "lo", "mi", "ter", "un", "sol", "ka", "ren"]
    rows = []
    for i in range(1500):
        words = ["".join(rng.choice(parts, 5)) for _ in range(40)]
        if i % 5 == 0:
            words[3:30:9] = ["renkalomi" + "".join(rng.choice(parts, 4)) for _ in range(3)]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(frame, frame.where("doc_id < 1000").select("doc_id", "toxic")).where("doc.doc_id >= 1000").collect()
    assert np.mean([r.score >= 0.5 for r in scored if r.doc.toxic]) > 0.9
    assert np.mean([r.score < 0.5 for r in scored if not r.doc.toxic]) > 0.9


def test_pipeline_stages_take_odd_rows_and_empty_tables(spark, docs):
    for frame in (docs, docs.limit(0)):
        given = frame
        for name, stage in corpus_pipeline.STAGES:
            path = f"{work_root(spark)}/test-pipeline/{frame is docs}/{name}"
            stage(spark, given, "").write.parquet(path)
            given = spark.read.parquet(path)
            assert name == "packing" or given.columns == docs.columns
        assert (given.count() > 0) == (frame is docs)


def test_other_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert sharding.shard(none).count() == topk.top_inner_products(vectors, vectors).count() == 0
    assert urls.judge_urls(none, "text").count() == toxicity.score_toxicity(none, labels).count() == 0
    assert {r.score for r in toxicity.score_toxicity(docs, labels).collect()} == {0.0}
