"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratus.llm import (chunk_table, cover_tree, graph_search, host_trust, jaccard_join, language_id, mixing, piece_codec, quality, queries,
                         shard_tree, token_archive)
from stratus.llm.shingles import shingle_set

LETTERS = "abcdefghijklmnop"
SCHEMA = "doc_id long, text string, lang string, source string, score string"


def _text(rng, n):
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies, nulls, repeated ids, odd blanks, a long word and a clashing column."""
    rng = random.Random(3)
    texts = [_text(rng, rng.randint(1, 120)) for _ in range(60)]
    long = _text(rng, 300).split(" ")
    family = [" ".join(long[:k] + ["edited"] + long[k + 1:]) for k in range(0, 300, 12)]
    odd = [None, "", " ", "  two  blanks ", "a\nb\n\nc\td", "é ü ß 中文 😀 x", "it's don't 12 3,4 ...!", "<|endoftext|> </s>", "Z" * 5000, "One Two", "one two", "\n", "a b  c",
           "a \tb", "a\tb ", "a b\u00a0c", "a  b\u00a0c", "x▁ ▁y"]
    rows = [(i, t, random.Random(i).choice(["xx", "yy", None]), f"s{i % 4}" if i % 7 else None, "own") for i, t in enumerate(texts + family + odd + texts[:5])]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None, None)], SCHEMA)


def _components(sets, percent):
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: top(i) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(docs, words, percent):
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = [x for x in "".join(c if c not in "\t\n\v\f\r" else " " for c in (r.text or "")).translate({i: i + 32 for i in range(65, 91)}).split(" ") if x]
        sets[r.doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    want = _components(sets, percent)
    found = jaccard_join.similar_documents(docs, words=words, percent=percent).where("id is not null").collect()
    assert {(r.id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), want[i]) for i, s in sets.items()}
    kept = jaccard_join.without_copies(docs, words=words, percent=percent)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([None, *set(want.values())])


def test_copies_link_through_a_text_that_no_other_resembles(spark):
    # made-up triples: two texts each differ from a third by one word, and too much from each other
    rng, parts = random.Random(6), [[], [], []]
    for i in range(0, 90, 3):
        text = _text(rng, 100).split(" ")
        for k, at in enumerate((30, 60, None)):
            parts[k].append((i + k, " ".join("edited" if j == at else w for j, w in enumerate(text))))
    # no task reads two of a triple, so their shingles seem equally rare and many a triple has one prefix
    rows = spark.createDataFrame(spark.sparkContext.parallelize(sum(parts, []), 3), "doc_id long, text string")
    found = jaccard_join.similar_documents(rows, words=3, percent=90).collect()
    assert {r.id: r.component_id for r in found} == {i: i - i % 3 for i in range(90)}


def test_texts_with_a_common_passage_pair_once(spark):
    """Made-up prefixes: texts 1 to 3 share twenty shingles, text 4 shares the last of these alone."""
    prefixes = {v: [*range(v * 100, v * 100 + 3), *range(20)] for v in (1, 2, 3)} | {4: [*range(400, 405), 19]}
    rows = [(v, v, v, 1, 200, [0] * 4, t, at, p[max(0, at - jaccard_join.LOOK_BACK):at]) for v, p in prefixes.items() for at, t in enumerate(p)]
    apart = spark.createDataFrame(rows, "variant long, group long, part long, main long, size long, odd array<long>, token long, at int, before array<long>")
    found = jaccard_join._candidates(apart, 80).collect()
    assert sorted(tuple(sorted(r)) for r in found) == [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)]


def test_long_texts_hash_as_short_ones(monkeypatch):
    text = _text(random.Random(1), 4000).encode()
    whole = shingle_set(text, 3)
    monkeypatch.setattr("stratus.llm.shingles.SLICE_BYTES", 1000)
    assert np.array_equal(shingle_set(text, 3), whole)


def test_archive_gives_back_the_tokenizer_ids(spark, docs, scratch_dir):
    import tokenizers

    path = token_archive.default_tokenizer()
    own = tokenizers.Tokenizer.from_file(path)
    ids = docs.select("doc_id", token_archive.token_ids(docs.text, path).alias("ids"))
    token_archive.write_archive(ids, f"{scratch_dir}/archive", end_id=0)
    found = token_archive.read_archive(spark, f"{scratch_dir}/archive").orderBy("start").collect()
    want = Counter((r.doc_id, tuple([*own.encode(r.text or "", add_special_tokens=False).ids, 0])) for r in docs.collect())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == want
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    assert [r.doc_id for r in found] == sorted([r.doc_id for r in found], key=lambda x: (x is not None, x))


def test_token_ids_of_many_texts_equal_the_tokenizer(monkeypatch):
    import tokenizers

    path = token_archive.default_tokenizer()
    own = tokenizers.Tokenizer.from_file(path)
    draw = random.Random(2)
    # made up for this test: words, marks and blanks of all kinds in any order
    texts = ["", None, "a\n", " a", "one <|endoftext|> two", "it's 'so', (He)\n\"x\"!", "a\x85b", "a\u200bb c", "日本 語\nх"]
    texts += ["".join(draw.choices("aB é'.,\n\t 1\"日-s ", k=draw.randrange(1, 30))) for _ in range(2000)]
    monkeypatch.setattr("stratus.llm.chunk_table.SLICE_BYTES", 5000)
    found = [x for part in chunk_table.text_slices(pa.array(texts)) for x in token_archive.ByteTokenizer(path, limit=50).encode(part).to_pylist()]
    assert found == [np.array(own.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_texts_share_the_encoding_of_their_words():
    seen = []

    def encode(words: list[str]) -> list[bytes]:
        seen.extend(words)
        return [w.encode() for w in words]

    found = chunk_table.joined_ids(pa.array(["x a b a", "x b\na", "x"]), encode)
    assert found.to_pylist() == [b"\txaba", b"\txb\na", b"\tx"]
    assert sorted(seen) == ["\tx", "\na", "a", "b"]


def test_byte_code_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        control, data = token_archive.pack_values(values[:n])
        assert np.array_equal(token_archive.unpack_values(control, data, n), values[:n])


def test_pieces_equal_the_library(docs):
    import sentencepiece

    path = piece_codec.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in docs.select("text", piece_codec.encode_and_decode(docs.text, path).alias("x")).collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.x.ids, "<u4").tolist() == ids and r.x.decoded == library.decode(ids)


def test_shards_follow_their_law(spark, docs):
    found = shard_tree.sharded_documents(docs, shard_tree.founded(24), shard_tree.founded(24, added=1)).collect()
    assert len(found) == docs.count() and all(r.grown_shard in (r.shard, 24) for r in found)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    many = spark.range(24_000).select(shard_tree.shard_of(F.col("id"), shard_tree.founded(24)).alias("s")).groupBy("s").count().collect()
    assert len(many) == 24 and all(800 < r["count"] < 1200 for r in many)


def test_quotas_and_flow(spark):
    patterns = spark.createDataFrame([(["a"], 100), (["b"], 100), ([None], 1)], "m array<string>, n long")
    found = {r.source: r.target for r in mixing.source_targets(patterns).collect()}
    assert [found[s] for s in ("a", "b", None)] == pytest.approx([198 * 5 / 7, 198 * 2 / 7, 3])
    # the pattern in both sources goes where only it can help, so nothing is taken twice
    assert mixing.route([(10.0, [0]), (10.0, [0, 1])], [10.0, 10.0]) == pytest.approx([10, 10])
    assert mixing.route([(10.0, [0]), (5.0, [1])], [5.0, 15.0]) == pytest.approx([5, 15])


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = spark.createDataFrame([(i, _text(rng, rng.randint(1, 60)), f"s{i % 3}" if i % 10 else None) for i in range(900)], "doc_id long, text string, source string")
    taken = defaultdict(int)
    found = mixing.document_copies(rows).collect()
    for r in found:
        taken[r.source, r.target] += r["size"] * r.copies
    assert len(found) == 900 and all(0 <= r.copies <= 3 for r in found) and all(abs(n - target) <= 60 for (_, target), n in taken.items())
    mixed = mixing.mixed_documents(rows)
    assert mixed.columns == rows.columns and mixed.count() == sum(r.copies for r in found)


def _vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((120, 8))
    x = np.concatenate([base, base[:40] + rng.standard_normal((40, 8)) * 0.1, np.repeat(base[:1], 30, 0)]) * rng.uniform(0.5, 2, (190, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [float("inf")] + [0.0] * 7), (905, [1.0, 2.0])]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK_ROWS", 50)
    x, rows = _vectors(spark)
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.95
    label = np.arange(190)
    while True:
        new = np.array([label[near[i]].min() for i in range(190)])
        if (new == label).all():
            break
        label = new
    found = {r.id: (r.n_links, r.component_id) for r in cover_tree.similar_vectors(rows).collect()}
    assert found == {i: (int(near[i].sum()) - 1, int(label[i])) for i in range(190)} | {i: (0, i) for i in range(900, 906)}


def test_graph_search_finds_the_largest_products(spark):
    x, rows = _vectors(spark)
    found = defaultdict(list)
    for r in graph_search.nearest(graph_search.build_index(rows, "vec_id", "embedding"), rows, "vec_id", "embedding", k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.id)
    product = x @ x.T
    np.fill_diagonal(product, -np.inf)
    hits = [len(set(np.argsort(-product[i], kind="stable")[:5].tolist()) & set(found[i])) for i in range(190)]
    assert sum(hits) >= 0.9 * 5 * 190 and set(found) == set(range(190))


def test_graph_search_finds_equal_vectors(spark):
    x = np.random.default_rng(4).standard_normal((900, 8))
    x[300:] = x[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    index = graph_search.build_index(rows, "vec_id", "embedding")
    queries_ = rows.where("vec_id in (0, 300, 310, 899)")
    found = defaultdict(list)
    for r in graph_search.nearest(index, queries_, "vec_id", "embedding").orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.id)
    product = x @ x[0]
    want = sorted(range(900), key=lambda i: (-round(product[i], 9), i))
    assert found == {q: [i for i in want if i != q][:20] for q in (0, 300, 310, 899)}


def test_rules_and_distrust_judge_pages(spark):
    link = '<a href="https://bad.example.org/x">'
    rows = [(1, "http://WWW.Example.com/en/1?q", ""), (2, "http://a.example.com/en/1", ""), (3, "https://shop.com/", ""), (4, None, None), (5, "no url", ""),
            (6, "http://bad.example.org/spam/1", ""), (7, "http://farm.test/page", link), (8, "http://clean.test/page", "")]
    rules = [*queries.PAGE_RULES, host_trust.Rule("bad.example.org/spam/", "block")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judge_pages(spark.createDataFrame(rows, "page_id int, url string, html string"), rules, most_distrust=0.3).collect()}
    assert found[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow") and found[2][2:] == ("example.com/en/", "block")
    assert found[3][2:] == ("com/", "allow") and found[4] == ("", "", None, "allow") and found[5] == ("", "", None, "allow")
    assert found[7][2:] == (None, "block") and found[8][2:] == (None, "allow")


def test_languages_and_quality_on_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    right = queries.document_languages(spark, base).where("held_out").join(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert right.where("lang = lang_pred").count() >= 0.97 * right.where("lang is not null").count()
    scored = queries.document_quality(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    assert scored.where("predicted = quality").count() >= 0.9 * scored.count()


def test_odd_texts_and_empty_tables(spark, docs):
    profiles = language_id.learn_profiles(docs)
    found = language_id.identify_languages(docs, profiles)
    assert found.count() == docs.count() and {r.lang_pred for r in found.where("text is null or text = ''").collect()} == {"und"}
    nothing = language_id.learn_profiles(docs.limit(0))
    assert nothing.identify("some text") == ("und", 0.0)
    assert quality.score_quality(docs, quality.fit_quality(docs.limit(0), docs, label="score")).where("score = 0.5").count() == docs.count()
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0 and mixing.document_copies(docs.limit(0)).count() == 0
    assert zlib.crc32(b"") == 0 == shard_tree.sharded_documents(docs.where("text is null"), shard_tree.founded(2), shard_tree.founded(2)).first().text_crc32


def test_default_thresholds_separate_hosts_whose_rules_are_hidden(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    rows = pages.select("page_id", host_trust.url_host(pages.url).alias("host"), host_trust.url_path(pages.url).alias("path"), "html")
    rule, hidden = host_trust.longest_rule(F.col("host"), F.col("path"), queries.PAGE_RULES)["verdict"], F.pmod(F.xxhash64("page_id"), F.lit(2)) == 0
    rows = rows.withColumns({"rule": rule, "hidden": hidden})
    seeds = rows.where("host != ''").groupBy("host").agg(F.count("*").alias("pages"), F.count_if(F.expr("not hidden and rule = 'allow'")).alias("allowed"),
                                                         F.count_if(F.expr("not hidden and rule = 'block'")).alias("blocked"))
    shares = host_trust.host_shares(host_trust.host_links(rows.select("host", "html"), "html"), seeds)
    bad = host_trust.distrusted(F.col("trust"), F.col("distrust"))
    found = {r.rule: r.share for r in rows.where("hidden and rule is not null").join(shares, "host").groupBy("rule").agg(F.avg(bad.cast("int")).alias("share")).collect()}
    assert found["block"] > 0.1 and found["block"] > 5 * found["allow"], found
    judged = queries.page_verdicts(spark, f"{data_root}/sf0.1").where("rule is null").groupBy("verdict").count().collect()
    assert {r.verdict for r in judged} == {"allow", "block"}, judged


def test_ranks_equal_a_dense_walk(spark):
    rng = np.random.default_rng(1)
    links = [(f"h{a}", f"h{b}", int(rng.integers(1, 5))) for a in range(12) for b in range(12) if a != b and rng.random() < 0.25]
    seeds = [(f"h{i}", int(rng.integers(3, 9)), i % 3, (i + 1) % 2) for i in range(12)]
    found = {r.host: r for r in host_trust.host_ranks(spark.createDataFrame(links, "source string, target string, n long"),
                                                      spark.createDataFrame(seeds, "host string, pages long, allowed long, blocked long"), tolerance=1e-6).collect()}
    n = np.zeros((12, 12))
    for a, b, k in links:
        n[int(a[1:]), int(b[1:])] = k
    ahead, back = (m / np.maximum(m.sum(1, keepdims=True), 1) for m in (n, n.T))
    for rank, walk, column in (("trust", ahead, 2), ("reach", ahead, 1), ("distrust", back, 3), ("lead", back, 1)):
        start = np.array([s[column] for s in seeds]) * 0.3
        want = np.linalg.solve(np.eye(12) - 0.7 * walk.T, start)
        assert np.allclose([found[f"h{i}"][rank] for i in range(12)], want, atol=1e-4)


def test_deep_hosts_and_clashing_columns(spark):
    deep = ".".join(f"l{i}" for i in range(122)) + ".org"
    rows = spark.createDataFrame([(1, f"http://{deep}/", "", "own", "own", "own")], "page_id int, url string, html string, known_host string, ruled string, fit string")
    links = host_trust.host_links(rows.select(host_trust.url_host(rows.url).alias("host"), "html"), "html").where(F.col("source") == deep).collect()
    assert [r.target for r in links] == [deep.split(".", 1)[1]]
    r = host_trust.judge_pages(rows, queries.PAGE_RULES).first()
    assert (r.known_host, r.ruled, r.fit, r.verdict) == ("own", "own", "own", "allow")


def test_a_crowd_of_close_vectors_gives_few_pairs():
    x = np.random.default_rng(5).standard_normal((600, 8)) * 0.16 + np.eye(8)[0] * 2  # many cosines lie around the threshold
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    tree = cover_tree.Tree(np.arange(600), u, cover_tree.nested_levels(u))
    n_a, n_b, pairs = cover_tree.close_pairs(tree, tree, 0.95)
    near = u @ u.T >= 0.95
    assert np.array_equal(n_a + n_b, near.sum(1) - 1) and near.sum() > 20_000 and pairs.shape[1] < 600
