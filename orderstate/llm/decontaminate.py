"""Find benchmark passages in training text with a positional inverted index.

The index holds postings (term, document row, position) of the training text.
A phrase is looked up from its rarest term: the postings of that term, moved
by the term's offset in the phrase, are the possible starts, and the lists of
the other terms are intersected with them. Only terms that are the rarest of
some phrase are posted, each with the terms around it, so that the remaining
lists are intersected where the posting lies instead of in further joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstate.llm.filters import bit_filter, marked
from orderstate.operators.scan import stage

#: Words of a phrase that counts as taken from a test item.
PHRASE = 13
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def terms(text: Column) -> Column:
    """The words of ``text`` in order, as 64-bit hashes; null has none.

    A-Z are lower-cased; a word is a run of letters, digits and characters
    beyond ASCII.
    """
    words = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def phrases(items: DataFrame, length: int = PHRASE) -> DataFrame:
    """Distinct phrases (``phrase``: its terms) of the items, with the ids of the items that have them.

    An item of fewer words than ``length`` is one phrase; one without words has none.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("t") - F.lit(length - 1), F.lit(1)))
    return (
        items.select(F.col("item_id").cast("string").alias("item_id"), terms(F.col("text")).alias("t"))
        .where(F.size("t") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda s: F.slice("t", s, F.lit(length)))).alias("phrase"))
        .groupBy("phrase")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _with_rarest_term(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``term`` and ``offset``: the term of each phrase that the training text has least often."""
    places = found.select("phrase", F.posexplode("phrase").alias("offset", "term"))
    vocabulary = places.select(F.col("term").alias("h")).distinct()
    bits = bit_filter(vocabulary)
    counts = (
        docs.select(F.explode(F.filter(terms(F.col("text")), lambda h: marked(bits, h))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rarest = (
        places.join(counts, "term", "left")
        .groupBy("phrase")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")).alias("least"))
    )
    return found.join(rarest, "phrase").select("phrase", "items", "least.offset", "least.term", "least.n")


def _pair(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def post(docs: DataFrame, wanted: DataFrame, length: int = PHRASE) -> DataFrame:
    """One row per document: ``row``, its columns but the text, ``n_words`` and ``postings``.

    A posting has ``term``, ``position`` and ``around``: the terms from
    ``length - 1`` places before to as many after it (null outside the text).
    Terms are posted where they are wanted and stand beside a word that some
    phrase has beside them, so a frequent term costs little.
    """
    beside = wanted.select(
        F.when(F.size("phrase") == 1, F.xxhash64("term"))
        .when(F.col("offset") + 1 < F.size("phrase"), _pair(F.col("term"), F.get("phrase", F.col("offset") + 1)))
        .otherwise(_pair(F.get("phrase", F.col("offset") - 1), F.col("term")))
        .alias("h")
    )
    rare, near = bit_filter(wanted.select(F.col("term").alias("h"))), bit_filter(beside)
    t = F.col("_terms")
    after = lambda i: marked(near, _pair(F.get(t, i), F.get(t, i + 1)))
    before = lambda i: marked(near, _pair(F.get(t, i - 1), F.get(t, i)))
    hits = F.filter(
        F.transform(t, lambda h, i: F.when(marked(rare, h) & (after(i) | before(i) | marked(near, F.xxhash64(h))), i)),
        lambda i: i.isNotNull(),
    )
    posting = lambda i: F.struct(
        F.get(t, i).alias("term"),
        i.alias("position"),
        F.array(*[F.get(t, i + F.lit(k)) for k in range(1 - length, length)]).alias("around"),
    )
    return (
        docs.withColumn("_terms", terms(F.col("text")))
        .withColumn("_hits", hits)
        .select(
            F.monotonically_increasing_id().alias("row"),
            *[c for c in docs.columns if c != "text"],
            F.size("_terms").cast("long").alias("n_words"),
            F.transform("_hits", posting).alias("postings"),
        )
    )


def find_phrases(index: DataFrame, wanted: DataFrame, length: int = PHRASE) -> DataFrame:
    """Exact occurrences: ``row``, ``start`` and ``end`` (exclusive) in words, ``phrase`` and ``items``."""
    lists = index.select("row", F.explode("postings").alias("p")).select("row", "p.*")
    here = F.slice("around", F.lit(length) - F.col("offset"), F.size("phrase"))
    start = F.col("position") - F.col("offset")
    return (
        lists.join(wanted, "term")
        .where((start >= 0) & (here == F.col("phrase")))
        .select("row", start.alias("start"), (start + F.size("phrase")).alias("end"), "phrase", "items")
    )


def find_near(docs: DataFrame, items: DataFrame, n_terms: int = 4, slack: int = 10) -> DataFrame:
    """Proximity matches: documents where an item's rarest terms stand about as in the item.

    The ``n_terms`` terms that the training text has least often are looked
    up; a match has all of them with starts (position less offset in the item)
    within one or two neighbouring blocks of ``slack`` words. Returns
    ``doc_id``, ``item_id`` and ``near`` (a word position). Items of fewer
    words use what they have; items without words match nothing.
    """
    whole = items.select("item_id", terms(F.col("text")).alias("phrase")).where(F.size("phrase") > 0)
    places = whole.select("item_id", F.posexplode("phrase").alias("offset", "term"))
    bits = bit_filter(places.select(F.col("term").alias("h")).distinct())
    kept = F.filter(
        F.transform(terms(F.col("text")), lambda h, i: F.when(marked(bits, h), F.struct(h.alias("term"), i.alias("position")))),
        lambda p: p.isNotNull(),
    )
    lists = docs.select("doc_id", F.explode(kept).alias("p")).select("doc_id", "p.*")
    counts = lists.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("item_id").orderBy(F.coalesce("n", F.lit(0)), "offset")
    rarest = places.join(counts, "term", "left").withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n_terms)
    asked = rarest.groupBy("item_id").agg(F.countDistinct("offset").alias("asked"))
    block = F.floor((F.col("position") - F.col("offset")) / F.lit(slack))
    return (
        lists.join(rarest.select("item_id", "offset", "term"), "term")
        .withColumn("block", F.explode(F.array(block, block + 1)))
        .groupBy("doc_id", "item_id", "block")
        .agg(F.countDistinct("offset").alias("found"), F.min("position").alias("near"))
        .join(asked, "item_id")
        .where(F.col("found") == F.col("asked"))
        .groupBy("doc_id", "item_id")
        .agg(F.min("near").alias("near"))
    )


def mark_contaminated(docs: DataFrame, items: DataFrame, share: float = 0.05, length: int = PHRASE) -> DataFrame:
    """Add to each document how much of it stands in ``items``.

    ``docs`` needs ``text`` and ``items`` needs ``item_id`` and ``text``. The
    text is replaced by ``n_words``, ``n_hit`` (words inside any occurrence of
    a phrase), ``n_items``, ``item_ids`` (sorted as strings) and
    ``contaminated`` (``n_hit`` is at least ``share`` of the words, and not 0).
    Every row is judged on its own, also when ids repeat or are null; a null
    text has no words. Columns of the result's names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("row", "n_words", "postings", "n_hit", "n_items", "item_ids", "contaminated")
    wanted = stage(_with_rarest_term(phrases(items, length), docs), spark, "phrases")
    index = stage(post(docs, wanted, length), spark, "postings")
    found = find_phrases(index, wanted, length)
    order = Window.partitionBy("row").orderBy("start", "end")
    covered = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest(F.col("start"), F.coalesce("covered", F.lit(0))))
    hit = (
        found.select("row", "start", "end").withColumn("covered", covered).groupBy("row").agg(F.sum(fresh).alias("n_hit"))
    )
    ids = (
        found.select("row", F.explode("items").alias("item"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        index.drop("postings")
        .join(hit, "row", "left")
        .join(ids, "row", "left")
        .withColumn("n_hit", n_hit)
        .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))
        .withColumn("n_items", F.size("item_ids").cast("long"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") / F.col("n_words") >= share))
        .drop("row")
    )
