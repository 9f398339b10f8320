"""The operators on small made-up tables, odd and empty ones included."""

import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstate.llm import decontaminate, jaccard, main_text, packing, preferences, quality, sketch, substring_dedup, token_files, toxicity
from orderstate.session import work_dir


def by_id(frame, *columns):
    return sorted(tuple(r) for r in frame.where("doc_id is not null").select("doc_id", *columns).collect())


def test_similar_documents(spark, odd):
    found = jaccard.link_similar(odd)
    assert found.count() == odd.count()
    assert by_id(found, "n_shingles", "component_id") == [
        (1, 196, 1), (2, 193, 1), (3, 196, 1), (4, 0, 4), (5, 0, 5), (6, 8633, 6), (7, 1, 7), (7, 1, 7), (8, 2, 8), (8, 2, 8)
    ]
    assert jaccard.link_similar(odd.limit(0)).count() == 0


def test_similar_documents_that_stand_twice(spark):
    # Made-up texts: windows of one long passage, some with a word changed.
    rng = np.random.default_rng(2)
    texts = []
    for i in range(200):
        start = int(rng.integers(800))
        words = [f"w{k % 800}" for k in range(start, start + 60)]
        for _ in range(int(rng.integers(0, 2))):
            words[int(rng.integers(60))] = f"x{i}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(56)} for t in texts]
    least = list(range(200))
    for a in range(200):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(least[a], least[b]), min(least[a], least[b])
                least = [new if x == old else x for x in least]
    docs = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string")
    assert by_id(jaccard.link_similar(docs), "component_id") == sorted(list(enumerate(least)) * 2)


def test_repeated_substrings(spark, odd):
    found = substring_dedup.remove_repeats(odd, 100)
    rows = {r.doc_id: r for r in found.where("doc_id < 7").collect()}
    assert found.count() == odd.count()
    assert [rows[i].n_spans for i in (1, 2, 3, 4, 5)] == [1, 1, 1, 0, 0]
    assert rows[3].text == "" and rows[2].n_removed == rows[2].n_bytes
    assert rows[5].kept_sha256 == hashlib.sha256(b"").hexdigest()
    assert substring_dedup.remove_repeats(odd.limit(0)).count() == 0


def test_contamination(spark, odd):
    items = spark.createDataFrame([(1, "word7 word8 WORD9"), (2, "one TWO"), (3, ""), (None, None)], "item_id long, text string")
    found = decontaminate.mark_contaminated(odd, items)
    assert found.count() == odd.count()
    assert by_id(found.where("n_hit > 0"), "n_words", "n_hit", "item_ids", "contaminated") == [
        (1, 200, 3, ["1"], False), (2, 197, 3, ["1"], False), (3, 200, 3, ["1"], False), (7, 3, 2, ["2"], True), (7, 3, 2, ["2"], True)
    ]
    assert decontaminate.mark_contaminated(odd, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.mark_contaminated(odd.limit(0), items).count() == 0
    assert {r.doc_id for r in decontaminate.find_near(odd, items, slack=5).where("item_id = 1").collect()} == {1, 2, 3}


def test_fingerprints(spark, odd):
    found = sketch.fingerprint_edits(odd)
    rows = {r.doc_id: r for r in found.where("doc_id in (1, 2, 3, 4, 5)").collect()}
    assert found.count() == odd.count()
    assert rows[1].fingerprint == rows[3].fingerprint != rows[2].fingerprint
    assert rows[1].near_next > 0.9 and rows[4].near_next == 1.0 and rows[5].fingerprint == ""
    text = odd.where("doc_id = 3").first().text
    assert rows[3].edited_sha256 == hashlib.sha256(text[: len(text) - len(text) // 4].encode()).hexdigest()
    assert sketch.fingerprint_edits(odd.limit(0)).count() == 0


def test_token_files(spark, odd, vocabulary):
    path = work_dir(spark, "tokens")
    token_files.write_token_files(odd, path, vocabulary, 2, 49_408, shard_chars=1000)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 7, 8, 8]
    assert all(b.start == a.start + a.n_tokens for a, b in zip(rows, rows[1:]))
    assert token_files.read_tokens(spark, path, [4]) == {4: [2]}
    empty = work_dir(spark, "tokens")
    token_files.write_token_files(odd.limit(0), empty, vocabulary, 2, 49_408)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_packing(spark, odd, vocabulary):
    pieces = packing.pack(odd, vocabulary, 0, 256)
    assert pieces.select("doc_id").distinct().count() == odd.select("doc_id").distinct().count()
    rows = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= 256 for r in rows)
    assert packing.pack(odd.limit(0), vocabulary).count() == 0


def test_quality_shrinks_small_sites(spark, odd):
    scored = odd.drop("evidence").withColumn("evidence", F.when(F.col("source") == "a", 0.9).otherwise(0.2))
    found = quality.add_posterior(scored, ["source", "lang"])
    shares = {r.source: r.site_share for r in found.collect()}
    assert found.count() == odd.count() and 0.2 < shares["b"] < shares["a"] < 0.9
    labels = spark.createDataFrame([(1, 1, 0), (4, 0, 0), (9, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    for docs, known in ((odd, labels), (odd, labels.limit(0)), (odd.limit(0), labels)):
        assert quality.judge(docs, known).count() == docs.count()
        assert toxicity.score(docs, toxicity.fit(docs, known)).count() == docs.count()


def test_toxicity_finds_held_out_insults(spark):
    # Made-up texts; "blargh" and "zonkhead" stand for insults.
    text = lambda i: " ".join(f"{'lo' * (1 + (i + k) % 3)}{'mi' * (1 + (i // 5 + k) % 5)}rem{(i // 5 * k + i) % 101}" for k in range(40))
    rows = [(i, text(i) + (" you blargh and zonkhead" if i % 5 == 0 else " you friend"), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id % 3 != 1").select("doc_id", "toxic"))
    wrong = toxicity.score(docs, model).join(docs, "doc_id").where("doc_id % 3 = 1 and (score >= 0.7) != (toxic = 1)")
    assert wrong.count() == 0


def test_toxicity_learns_the_wording_of_small_groups(spark):
    # Made-up texts; "blargh" stands for the usual insult, "zonkhead" and the short "zq" for those of two small groups.
    text = lambda i: " ".join(f"{'lo' * (1 + (i + k) % 3)}{'mi' * (1 + (i // 5 + k) % 5)}rem{(i // 5 * k + i) % 101}" for k in range(40))
    insult = lambda i: "friend" if i % 4 else {0: "zonkhead", 1: "zq"}.get(i // 4 % 34, "blargh")
    rows = [(i, f"{text(i)} you {insult(i)}", int(i % 4 == 0), insult(i)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, insult string")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    assert {"zq"} < set(model.toxic) and any("zonkhead".startswith(stem) for stem in model.toxic)
    least = {r.insult: r.s for r in toxicity.score(docs, model).join(docs, "doc_id").groupBy("insult").agg(F.min("score").alias("s")).collect()}
    assert min(least[i] for i in ("blargh", "zonkhead", "zq")) >= 0.7 > least["friend"]


def test_toxicity_cut_parts_the_classes():
    values, toxic = np.array([0.0, 1.0, 1.0, 2.0, 4.0, 4.0, 5.0]), np.array([0, 0, 1, 0, 1, 1, 1])
    assert toxicity.best_cut(values, toxic, np.ones(7)) == 3.0
    assert toxicity.best_cut(np.zeros(2), np.array([0, 1]), np.ones(2)) == 0.0


def test_toxicity_learns_any_number_of_words(spark):
    # Made-up texts; each "vile" word stands for an insult of its own.
    names = ["".join(chr(97 + i // 17**k % 17) for k in range(3)) + "vile" for i in range(300)]
    draw = np.random.default_rng(4)
    order = np.concatenate([draw.permutation(300) for _ in range(30)])
    text = lambda i: " ".join(str((i + 7) * (k + 3) ** 3) for k in range(20))
    toxic = [(2 * i, " ".join([text(i)] + [names[n] for n in order[10 * i : 10 * i + 10]]), 1) for i in range(900)]
    docs = spark.createDataFrame(toxic + [(2 * i + 1, text(i + 900) + " good friend", 0) for i in range(900)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    assert len(model.toxic) >= 300
    wrong = toxicity.score(docs, model).join(docs, "doc_id").where("(score >= 0.7) != (toxic = 1)")
    assert wrong.count() == 0


def test_preference_pairs(spark):
    # Made-up conversations.
    kind = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", "good day"), (2, 0, "user", None), (3, None, None, "x")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "what"), (2, 0, "user", ""), (None, 0, "user", "y"), (3, 0, "user", "x")]
    rows = preferences.preference_pairs(spark.createDataFrame(chosen, kind), spark.createDataFrame(rejected, kind)).orderBy("conv_id").collect()
    assert [(r.conv_id, r.n_common) for r in rows] == [(1, 1), (2, 1), (3, 0)]
    assert rows[0].prompt == "<|user|>\nhi<|end|>\n"
    assert [tuple(p) for p in rows[0].rejected] == [("<|assistant|>\n", False), ("what<|end|>\n", True)]
    assert rows[1].chosen == rows[1].rejected == []


def test_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<article><p>Text</article>"), (None, None, None), (1, "u", "")], "page_id long, url string, html string")
    assert sorted(r.text for r in main_text.extract_main_text(pages).collect()) == ["", "", "Text"]


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_keeps_the_columns_of_documents(spark, odd, empty, tmp_path):
    import corpus_pipeline

    labels = spark.createDataFrame([(1, 1, 0), (6, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd.select("doc_id", "text", "lang", "source", F.lit(1).cast("long").alias("n_chars")).limit(0 if empty else 99)
    for _, function in corpus_pipeline.STAGES[:-1]:
        kept = function(spark, docs, str(tmp_path))
        assert kept.dtypes == docs.dtypes
        docs = kept
    assert empty or {2, 3} & {r.doc_id for r in docs.select("doc_id").collect()} == set()


def test_pipeline_judges_every_row_on_its_own(spark, tmp_path):
    import corpus_pipeline

    # Made-up texts of more than 400 bytes; ids repeat or are null.
    text = lambda k: " ".join(f"{k}word{i}" for i in range(90))
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (2, text("c")), (2, "taken from the test"), (None, "taken from the test")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, "taken from the test")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for function in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.cut_repeats, corpus_pipeline.keep_uncontaminated):
        docs = function(spark, docs.withColumn("n_chars", F.length("text").cast("long")), str(tmp_path))
    assert sorted(r.text for r in docs.collect()) == [text("a"), text("b"), text("c")]


def test_pipeline_drops_bad_rows_alone(spark, tmp_path):
    import corpus_pipeline

    # Made-up texts: good ones are plain words, bad ones are symbols.
    good, bad = (lambda i: f"plain words number {i} stand here, as they should."), (lambda i: f"$$$ ### {i} @@@ %%% ^^^ &&&")
    rows = [(i, good(i) if i % 2 else bad(i)) for i in range(200)] + [(1, bad(500)), (None, bad(501)), (None, good(502))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' source", "'en' lang")
    labels = spark.createDataFrame([(i, i % 2) for i in range(2, 200)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == sorted([good(i) for i in range(1, 200, 2)] + [good(502)])


@pytest.mark.parametrize(
    "part", ["<a ", "<a", "<!x ", "<div>", "<div></p>", "<form class=ad>", "<a '", '<b ">', "</div x", "<p \"' ", "<script> ", "&amp", "<td>x"]
)
def test_broken_pages_take_linear_time(part):
    # Made-up pages of one megabyte that never close what they open.
    start = time.process_time()
    text = main_text.main_text("<p>A sentence that is long enough to count as a part of the article itself, as it goes on.</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20
    assert text.startswith("A sentence") or part == "&amp"
