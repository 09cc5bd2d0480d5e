"""Operators against brute force, exact round trips and held-out labels; all texts here are made up."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tapledger.llm import bpe, chat, html, jaccard, mixing, neighbours, quality, queries, token_counts, toxicity, vector_links

WORDS = [f"w{i}" for i in range(400)]
ODD = [None, "", " \n\t", "one", "One TWO three", "it's 12½ é漢字 🙂  \n x", "ab" * 3000, "a b c d e f g", "a b c d e f g", "A B c d e f g"]


def components(ids, linked):
    label = {i: i for i in ids}
    while True:
        before = dict(label)
        for a in ids:
            for b in ids:
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_ids_equal_tiktoken_and_decode_to_the_text(spark):
    ranks = queries.ranks()
    rows = list(enumerate(ODD))
    got = bpe.decode(bpe.encode(spark.createDataFrame(rows, "doc_id long, text string"), ranks), ranks).collect()
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.Vocabulary(ranks).ranks, special_tokens={})
    assert {r.doc_id: r.token_ids for r in got} == {i: own.encode_ordinary(t or "") for i, t in rows}
    assert {r.doc_id: bytes(r.decoded) for r in got} == {i: (t or "").encode() for i, t in rows}


def test_pieces_of_usual_length_merge_as_columns():
    vocabulary, rng = bpe.Vocabulary(queries.ranks()), random.Random(5)
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    short = ["".join(rng.choice("etaaaoinéж") for _ in range(n)) for n in range(2, 120)] + ["a" * n for n in range(2, bpe.COLUMN + 1)]
    for texts in (short, [*short, "a" * (bpe.COLUMN + 1), "ab" * 400]):
        assert "merges" not in vars(vocabulary)  # the index for long pieces, which takes more memory
        rng.shuffle(texts)
        ids, counts = vocabulary.merge([t.encode() for t in texts])
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [own.encode_ordinary(t) for t in texts]


def test_encoding_frees_memory_after_each_slab(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "")], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)
    run, freed = bpe.encode(docs, queries.ranks()), []
    monkeypatch.setattr(bpe, "release", lambda: freed.append(1))
    batch = pa.RecordBatch.from_pydict({"key": [1, 2, 3], "text": ["a word " * (bpe.SLAB // 8)] * 3})
    assert [len(freed) for _ in run(iter([batch]))] == [0, 1, 2]


def test_flat_files_give_back_all_lengths(spark, tmp_path):
    lengths = [0, 3, 1, 0, 7, 20, 0]
    df = spark.createDataFrame([([5] * n,) for n in lengths], "token_ids array<int>").coalesce(1)
    token_counts.write_token_files(df, str(tmp_path / "t"), 50_304)
    for block in (1, 4, 1000):
        found = token_counts.document_lengths(spark, str(tmp_path / "t"), 50_304, block).orderBy("document").collect()
        assert [r.n_tokens for r in found] == lengths and [r.document for r in found] == list(range(len(lengths)))


def test_shingle_components_equal_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD)
    for _ in range(25):
        base = [rng.choice(WORDS) for _ in range(rng.randrange(3, 80))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            copy = [rng.choice(WORDS) if rng.random() < 0.03 else w for w in base]
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    want = components(range(len(sets)), lambda a, b: a != b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit(1))
    got = jaccard.link_documents(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), c) for i, c in want.items()}
    assert jaccard.link_documents(df.limit(0)).count() == 0


def test_rows_without_an_id_link_others(spark):
    words = [f"w{n}" for n in range(60)]
    rows = [(1, " ".join(words[:44])), (None, " ".join(words[:52])), (2, " ".join(words)), (None, "a text that has no match at all")]
    linked = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), threshold=75)
    assert {r.doc_id: r.component_id for r in linked.collect()} == {1: 1, 2: 1, None: None}


def test_signature_tree_finds_every_component():
    rng = np.random.default_rng(5)
    base = [np.unique(rng.integers(0, 1 << 60, 60).astype(np.uint64)) for _ in range(12)]
    sets = [np.unique(np.concatenate([b[rng.random(len(b)) > 0.08], rng.integers(0, 1 << 60, 3).astype(np.uint64)])) for b in base for _ in range(7)]
    want = components(range(len(sets)), lambda a, b: a != b and jaccard._links(sets[a], sets[b], 75))
    got = components(range(len(sets)), lambda a, b, e=set(jaccard.linked(sets, np.arange(len(sets)), 75)): (a, b) in e)
    assert got == want


def vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    rows = [(i, [float(np.float32(x)) for x in base[i % 40] + (i // 40) * 0.02 * rng.normal(size=16)], i % 3 if i % 50 else None) for i in range(160)]
    rows += [(160, None, 1), (161, [0.0] * 16, 1), (162, [float("nan")] * 16, 1), (163, [None] * 16, 1), (164, rows[1][1], 1), (165, rows[1][1], 1)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def usable(rows):
    return {i: np.array(v) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}


def test_vector_links_equal_brute_force(spark):
    rows, df = vectors(spark)
    x, label = usable(rows), {i: c for i, _, c in rows}

    def linked(a, b):
        return (a != b and a in x and b in x and label[a] is not None and label[a] == label[b]
                and x[a] @ x[b] / np.linalg.norm(x[a]) / np.linalg.norm(x[b]) >= 0.98)
    want = components([r[0] for r in rows], linked)
    got = vector_links.link_vectors(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        a: (sum(linked(a, b) for b in want), c, a == c) for a, c in want.items()}


def test_nearest_equal_brute_force(spark, monkeypatch):
    rows, df = vectors(spark)
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 50)
    x = usable(rows)
    got = {(r.query_id, r["rank"]): (r.vec_id, round(r.score, 9)) for r in neighbours.nearest(df, F.col("vec_id") % 20 == 1, k=5).collect()}
    want = {}
    for q in (i for i in x if i % 20 == 1):
        near = sorted((float(np.sqrt(((x[q] - x[i]) ** 2).sum())), i) for i in x if i != q)[:5]
        want |= {(q, n + 1): (i, round(d, 9)) for n, (d, i) in enumerate(near)}
    assert got == want


@pytest.mark.parametrize("repetition", [1.0, 2.0, 50.0])
def test_mix_keeps_all_documents_and_the_limit(spark, repetition):
    rows = [(i, "big" if i % 10 else None if i % 20 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mixing.mix(docs, F.lit(10), repetition=repetition)
    times = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert len(times) == 2000 and max(times.values()) <= np.ceil(repetition)
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["small"] / 100 - min(repetition, 18)) < 0.1 and sizes["big"] == 1800
    assert mixing.mix(docs.limit(0), F.lit(10), repetition=2).count() == 0


def test_main_text_leaves_out_what_surrounds_an_article():
    body = "This is the text of the article and it has a lot to say about what was in the news for most of the day. " * 3
    page = f"""<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site &amp; name</header>
    <nav><ul><li><a href=x>Home</a></li></ul></nav><div class="cookie-notice">We use cookies on this site and that is all of it.</div>
    <article><h1>Head&nbsp;line</h1><p>{body}<p>Short&#33;</p><form><p>Name</p></form><section id="comments"><p>{body}</p></section></article>
    <aside>{body}</aside><footer>&copy; all</footer>"""
    assert html.main_text(page) == f"Head line\n{body.strip()}\nShort!"
    assert html.main_text(None) == html.main_text("") == html.main_text("<p>") == ""


def test_main_text_keeps_short_paragraphs_and_other_languages():
    short = [f"Paragraph {n} is short but belongs to the article." for n in range(6)]
    page = "".join(f"<p>{p}</p>" for p in short) + "<p><a href=x>Read more at the other site</a></p>"
    assert html.main_text(f"<article>{page}</article>") == "\n".join(short)
    finnish = ["Kaupungin uusi kirjasto avattiin eilen, ja sen ensimmäiset kävijät jonottivat ovella jo aamulla varhain.",
               "Rakennuksessa kolme kerrosta, joista ylimmässä lapset voivat lukea, leikkiä sekä kuunnella satuja joka päivä."]
    links = "<ul><li><a href=x>Etusivu</a><li><a href=y>Uutiset</a></ul>"
    assert html.main_text(f"<body>{links}<div>{''.join(f'<p>{p}' for p in finnish)}</div></body>") == "\n".join(finnish)
    assert html.main_text(f"<article>{links}{''.join(f'<p>{p}' for p in finnish)}</article>") == "\n".join(finnish)


def test_blocks_of_an_article_are_decided_by_words_links_and_neighbours(monkeypatch):
    body = "This is the text of the article and it has a lot to say about what was in the news for most of the day. " * 3
    keywords = " ".join(f"keyword{c}" for c in "abcdefghijklmnopqrstuvwxyz")
    thread = "".join(f"<div><p>{name}</p><p>{said}</p><p><a href=r>Reply</a></p></div>" for name, said in (("Ann", "Nice!"), ("Bob", "Not so sure"), ("Cy", "Agreed")))
    code = "<pre>" + "value = compute(value) ; " * 12 + "</pre>"
    page = f"<article><h1>Head</h1><p>{body}</p>{code}<p>{body}</p><p>By Dee</p><p>{keywords}</p>{{}}</article>"
    text = "\n".join(["Head", body.strip(), ("value = compute(value) ; " * 12).strip(), body.strip(), "By Dee"])
    assert html.main_text(page.format("")) == text
    assert html.main_text(page.format(thread)) == text
    assert html.main_text(page.format(f"<ol class='commentlist'><li>{body}</li></ol>")) == text
    monkeypatch.setattr(html, "STOP_WORDS", frozenset())
    assert keywords in html.main_text(page.format(""))


def test_main_text_looks_into_containers_before_it_drops_them():
    body = "This is the text of the article and it has a lot to say about what was in the news for most of the day. " * 3
    text, comments = f"<p>{body}</p>", f"<section id='comments'><article><p>{body} I agree.</p></article></section>"
    for around in ("<div class='content has-sidebar'>{}</div>", "<div class='entry social-share'>{}</div>", "<form>{}</form>", "<form><div class='widget'>{}</div></form>"):
        assert html.main_text(f"<body>{around.format(text)}</body>") == body.strip()
    assert html.main_text(f"<body><form>{text}{comments}</form></body>") == body.strip()
    assert html.main_text(f"<body><article>{text}</article>{comments}</body>") == body.strip()
    assert html.main_text(f"<body><nav><p>Menu<article>{text}</article></body>") == body.strip()


def test_repaired_roles_are_legal_and_cheapest(spark):
    assert [r for r, *_ in chat.repairs(["user", "user", "assistant"])] == ["user", "user", "assistant"]
    rng = random.Random(2)
    for _ in range(200):
        roles = [rng.choice(["system", "user", "assistant", None, "bot"]) for _ in range(rng.randrange(1, 9))]
        last = ""
        for role, repair, between in chat.repairs(roles):
            assert role == last if repair == "merge" else role in chat.NEXT[between or last]
            last = role
    df = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", None), (1, 2, None, "b"), (None, None, "assistant", "c")], "conv_id long, turn long, role string, text string")
    text = "".join(r.rendered for r in chat.format_chats(df).where("conv_id = 1").orderBy("turn").collect())
    assert text == "<|im_start|>user\na\n\n<|im_end|>\n<|im_start|>assistant\nb\n<|im_end|>\n"
    alone = [r.rendered for r in chat.format_chats(df.unionByName(df.where("conv_id is null"))).where("conv_id is null").collect()]
    assert len(alone) == 2 and set(alone) == {"".join(chat.OPEN.format(r) + t + chat.CLOSE for r, t in (("user", ""), ("assistant", "c")))}


def test_long_conversations_are_repaired_like_short_ones(spark, monkeypatch):
    rng = random.Random(5)  # turns made up for the test
    rows = [(c, t, rng.choice(["system", "user", "assistant", None]), f"t{t}") for c in range(4) for t in range(30)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = {(r.conv_id, r.turn): (r.repair, r.role) for r in chat.format_chats(df).collect()}
    monkeypatch.setattr(chat, "SEGMENT", 7)
    cut = chat.format_chats(df).collect()
    cost = {"keep": 0, "merge": chat.MERGE, "insert": chat.INSERT, "relabel": chat.RELABEL}
    assert len(cut) == len(whole)
    for c in range(4):
        pieces = sorted((r.turn, r.rendered) for r in cut if r.conv_id == c)
        text = "".join(p for _, p in pieces)
        assert text.count("<|im_start|>") == text.count("<|im_end|>")
        assert sum(cost[r.repair] for r in cut if r.conv_id == c) == sum(cost[repair] for (i, _), (repair, _) in whole.items() if i == c)


def test_digests_and_held_out_toxicity(spark, data_dir):
    folder = f"{data_dir}/sf0.1" if os.path.isdir(f"{data_dir}/sf0.1") else f"{data_dir}/sf0.01"
    first = queries.encode_documents(spark, f"{data_dir}/sf0.001").orderBy("doc_id").first()
    text = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where(F.col("doc_id") == first.doc_id).first().text
    assert first.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for scored, label, least in ((queries.score_toxicity(spark, folder).where("held_out"), "toxic", 0.9), (queries.score_quality(spark, folder), "quality", 0.95)):
        right = scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert right >= least


def test_sources_with_a_common_beginning_are_told_apart(spark):
    rng = random.Random(3)  # texts made up for the test
    rows = [(n, " ".join(rng.choices(["river", "stone", "cloud", "tree"], k=30)), "en", f"https://site-{'ab'[n % 2]}.example") for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = quality.score(docs, queries.quality_views(docs, labels)).where("doc_id >= 400").collect()
    assert len(scored) == 200 and all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored)


def test_every_unlabelled_document_can_be_taught_once():
    views = [np.array([[4.0], [-4.0], [0.0], [0.0]]), np.array([[0.0], [0.0], [4.0], [4.0]])]
    fit = np.array([1.0, 0.0])
    first, second = ([fit, fit], [[0.9, 0.9], [2.0, 2.0]]), ([-fit, fit], [[0.9, 0.9], [2.0, 0.9]])
    assert quality.taught(views, [first]).tolist() == [[-1] * 4, [1, 0, -1, -1]]
    assert quality.taught(views, [first, second]).tolist() == [[-1, -1, 1, 1], [1, 0, -1, -1]]


def test_every_expression_of_the_corpus_is_counted(spark):
    docs = spark.createDataFrame([(f"word{n} common word{n}",) for n in range(50)] + [(None,)], "text string")
    counts = {r.hash: r.n for r in toxicity._corpus_counts(docs).collect()}
    assert (counts.pop(0), counts.pop(1)) == (100, 100)
    # 51 words, and 11 beginnings of five letters: "word1" to "word4" begin eleven words each.
    assert sorted(counts.values()) == [1] * 56 + [11] * 4 + [50] * 2
