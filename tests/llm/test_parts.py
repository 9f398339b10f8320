"""The plain functions behind the operators, against simpler versions of them."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderstate.llm import grammar, main_text, packing, substring_dedup, suffixes
from orderstate.llm.batches import small
from orderstate.llm.ranges import KEY, RANGE, with_ranges
from orderstate.llm.shingles import shingle_sets
from orderstate.llm.tokens import WordTokenizer

ODD_TEXTS = ["", None, "  lead", "Hello, World's end.. x", "İstanbul ΑΣ. Å é", "a<|endoftext|>b.", "don't. can't,.", "x\x1cy\x85z", "日本語。", "ẞß. ŉ K.", "a b c d e f"]


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_and_common_prefixes(seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(1, 2 + seed % 4, rng.integers(0, 80))
    s = np.append(np.tile(text, 1 + seed % 3), 0).astype(np.uint16)
    order = suffixes.suffix_array(s)
    plain = s.tolist()
    assert order.tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])
    _, shared = suffixes.common_prefixes(s, order, closed=9, most=1000)
    for a, b in zip(order[:-1], order[1:]):
        n = 0
        while max(a, b) + n < len(s) and s[a + n] == s[b + n]:
            n += 1
        assert shared[b] == n


def test_suffix_array_recurses(monkeypatch):
    monkeypatch.setattr(suffixes, "FEW", 2)
    s = np.append(np.tile(np.random.default_rng(0).integers(1, 4, 50), 6), 0).astype(np.uint16)
    assert suffixes.suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(0, np.int64), np.zeros(5000, np.int64), rng.integers(0, 9, 20_000), np.tile(rng.integers(0, 500, 300), 40)):
        g = grammar.compress(ids, 1000)
        assert (grammar.decode(g) == ids).all()
        assert (grammar.decode(g, 17, 230) == ids[17:230]).all()
        assert len(g.sequence) <= len(ids)


def test_tokens_equal_the_library(vocabulary):
    from tokenizers import Tokenizer

    ids, sizes = WordTokenizer(vocabulary).encode(pa.array(ODD_TEXTS))
    ends = np.cumsum(sizes)
    plain = Tokenizer.from_str(vocabulary)
    for text, a, b in zip(ODD_TEXTS, ends - sizes, ends):
        assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_shingle_sets_of_sliced_batches():
    batch = pa.record_batch({"text": pa.array([*ODD_TEXTS, "A b\tc  d e F", "x x x x x x x"])})
    sets = [s for part in small([batch], limit=8) for s in shingle_sets(part["text"])]
    for text, found in zip(batch["text"].to_pylist(), sets, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        assert len(found) == len(want)


def test_repeated_starts():
    rng = np.random.default_rng(5)
    text = rng.integers(97, 123, 900).astype(np.uint8).tobytes()
    found = substring_dedup.repeated_starts([text[:500], text[300:800], b"short"], 100)
    assert [f.tolist() for f in found] == [list(range(300, 401)), list(range(101)), []]


def test_plan_places_every_document_once():
    counts = np.bincount(np.random.default_rng(1).integers(1, 65, 3000), minlength=65)
    plan = packing.make_plan(counts, 64)
    lengths = np.repeat(np.arange(65), counts)
    ranks = np.concatenate([np.arange(n) for n in counts])
    sequence, offset = packing._place(plan.key, plan.first_sequence, plan.offset, lengths, ranks)
    filled = np.zeros((plan.sequences, 64), int)
    for s, o, n in zip(sequence, offset, lengths):
        filled[s, o : o + n] += 1
    assert filled.max() == 1
    assert plan.sequences <= 1.01 * lengths.sum() / 64 + 1


def test_main_text_of_a_made_up_page():
    page = """<body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies to make this site work well.</div>
    <div class="post-content"><h2>Title</h2><p>One sentence that is long enough to be an article, of course it is.</p><p>Short.</p>
    <div class="ad-box">Buy now</div><p>5 &lt; 6 &amp;<br>done</p></div><div class="comments"><p>A reader's long opinion about all of it.</p></div>
    <script>var t = "</p>";</script><form><label>Mail</label></form></body>"""
    want = "Title\n\nOne sentence that is long enough to be an article, of course it is.\n\nShort.\n\n5 < 6 & done"
    assert main_text.main_text(page) == want
    assert main_text.main_text(None) == main_text.main_text("<nav>a</nav>") == ""


@pytest.mark.parametrize("around", [
    '<body class="post no-sidebar">{}', '<body><div class="page has-sidebar">{}</div>', '<body><div class="page has-sidebar"><article>{}</article></div>',
    '<body><form id="page"><main>{}</main></form>', '<head><title>Site</title><meta charset="utf-8"><body>{}', '<body><div style="overflow: hidden">{}</div>',
])
def test_main_text_inside_wrappers(around):
    # A made-up page; its comments are longer than the article.
    article = [f"Sentence {i} of the article is long enough to count, and so it goes on for a while until it ends here." for i in range(4)]
    comments = "".join(f"<p>Reader {i} has a long opinion about all of it and tells it at length, as readers like to do here.</p>" for i in range(9))
    inner = "".join(f"<p>{p}</p>" for p in article) + f'<div class="comments">{comments}</div><div class="sidebar"><p>More to read.</p></div>'
    page = f"<html>{around.format(inner)}<aside><article><p>Another story that you may like to read as well.</p></article></aside></html>"
    assert main_text.main_text(page) == "\n\n".join(article)


def test_minimum_cut_keeps_weak_nodes_with_their_neighbours():
    assert main_text.minimum_cut([5, -1, 5, -9], {(0, 1): 2, (1, 2): 2, (2, 3): 0.5}) == [True, True, True, False]


def test_ranges_stay_even_beside_a_far_off_id(spark):
    ids = [(i,) for i in range(1000)] + [(None,), (2**60,), (-(2**60),)]
    rows, table = with_ranges(spark.createDataFrame(ids, "doc_id long"), "doc_id", F.lit(1), 30)
    found = rows.groupBy(RANGE).agg(F.count(F.lit(1)).alias("n"), F.min(KEY).alias("first"), F.max(KEY).alias("last")).orderBy(RANGE).collect()
    assert sum(r.n for r in found) == 1003 and max(r.n for r in found) <= 60
    assert all(a["last"] < b["first"] for a, b in zip(found, found[1:]))
    assert [r.first for r in found] == [r.first_key for r in table.orderBy(RANGE).collect()]
