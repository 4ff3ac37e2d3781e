"""Exact round trips of token codecs, and pages, vectors and messages against known answers."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from listing_lake.llm import bpe, huffman, neighbours, quotes, token_files
from listing_lake.llm.main_text import block_tree, extract_main_text, main_text

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = [*"ab '\n\t.s1éÉAB,!#<|>ς", "  ", " ", "　", "日本", "🙂", "<|endoftext|>", "'ll", "́", "\x1c", "İ", "ﬁ", "word", " the"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    return [None, "", " ", "a" * 3000, *["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(1500)]]


def test_byte_level_round_trip(spark, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library, vocabulary = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    encoded = bpe.encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary)
    for row in bpe.decode_documents(encoded, vocabulary).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert row.text == text


def test_pieces_of_odd_letters():
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as file:
        stored = file.read()
    rng, letters = random.Random(1), "aBΣςİıJ\u030c\u0307\u0301ẞßǅK中한ที่भव🙂'sL.9Ⅷʰª\u200d𐐀"
    pieces = list({"".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(20000)})
    ids, counts = token_files._piece_encoder(stored)(pieces)
    expected = [found.ids for found in Tokenizer.from_str(stored).encode_batch_fast(pieces, add_special_tokens=False)]
    assert counts.tolist() == [len(own) for own in expected] and ids.tolist() == [i for own in expected for i in own]


def test_token_files_round_trip(spark, texts, scratch):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    documents = spark.createDataFrame([(3 * i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    tokenized = token_files.tokenize(documents.repartition(3), path, 1, "<u2").checkpoint()
    token_files.write_token_files(tokenized, f"{scratch}/files", "<u2")
    got, start = token_files.read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect(), 0
    assert len(got) == len(texts)
    for row, text in zip(got, texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens, row.start) == (ids, len(ids), start)
        start += len(ids)


@pytest.mark.parametrize("count", [1, 2, 255, 256, 257, 50_000])
def test_huffman_blocks(count):
    ids = np.minimum(np.random.default_rng(count).zipf(1.3, count), 30_000) - 1
    sizes = np.bincount(ids)
    code = huffman.canonical(huffman.code_lengths(sizes))
    payload, checkpoints = huffman.encode_block(ids, code)
    assert code.lengths.max() <= huffman.LONGEST
    assert np.array_equal(huffman.decode_block(payload, checkpoints, count, huffman.decoding_table(code)), ids)
    if count > 2:
        shares = sizes[sizes > 0] / count
        assert (sizes * code.lengths).sum() / count < 1 - (shares * np.log2(shares)).sum()


def test_neighbours_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 24)) + rng.normal(size=(6, 24))[rng.integers(0, 6, 1500)]
    vectors[200:400] = vectors[0]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24), (9060, [None] + [1.0] * 23), (9080, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = {}
    for row in got:
        found.setdefault(row.query_id, []).append(row.vec_id)
        assert row.score == pytest.approx(unit[row.query_id] @ unit[row.vec_id])
    hits = 0
    for query in range(0, 1500, 20):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:5]) & set(found[query]))
    assert len(found) == 75 and hits / 375 >= 0.95
    assert found[0] == [200, 201, 202, 203, 204]


def test_main_text(spark):
    # made-up pages
    page = """<!DOCTYPE html><title>T</title><script>var a="<p>no</p>"</script><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies on this site for many good reasons of ours</div>
      <article><h1>Head&amp;line</h1><p>First <b>bold</b>\n  text &lt;here&gt;<!-- no --><p>Yes.<div class="ad">Buy this now</div>
      <p class=x title="a>b">Last one, with an <a href=/x>inner link</a> and more words<br>on two lines</p>
      <form><input value=1>Subscribe to our letter</form><section id="comments"><p>A reader says something long</p></section></article>
      <aside>More</aside><footer>&copy; Site</footer"""
    soup = "<div><a href=/>Home</a></div><h1>A title of words</h1><p>" + "plain words " * 30 + "<p>" + "other words " * 20
    rows = [(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", soup), (5, "u", "<nav><a>Only a menu</a></nav>")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert got[0].text == ("Head&line\nFirst bold text <here>\nYes.\n"
                           "Last one, with an inner link and more words on two lines")
    assert [r.text for r in got[1:3]] + [got[4].text] == [""] * 3
    assert got[3].text.startswith("A title of words\nplain") and got[3].text.endswith("other words")
    assert all(r.n_chars == len(r.text) for r in got)


PROSE = "plain words of a text that goes on for a while and says something "
LINKED = "The <a href=/a>river with a name</a> flows through the south of the old country. "


def test_neighbours_in_many_cells(spark, monkeypatch):
    # clustered vectors, so that the stopping test leaves most of them unread
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 500)
    rng = np.random.default_rng(6)
    vectors = 4 * rng.normal(size=(30, 24))[rng.integers(0, 30, 5000)] + rng.normal(size=(5000, 24))
    vectors[::3] = vectors[0]  # a third of all rows are one vector
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] * 2, "vec_id long, vector array<double>")
    queries = table.where("vec_id % 20 = 1")
    searched = neighbours.neighbours_found(table, queries, 5).agg({"searched": "sum"}).first()[0]
    assert searched < 0.25 * 250 * 5000
    found = {}
    for row in neighbours.nearest_neighbours(table, queries).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    unit, hits = vectors / np.linalg.norm(vectors, axis=1)[:, None], 0
    for query in range(1, 5000, 20):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        nearest = np.lexsort((np.arange(5000), -scores))[:5].tolist()
        hits += len(set(nearest) & set(found[query]))
        if query % 3 == 0:
            assert found[query] == nearest
    assert len(found) == 250 and hits / 1250 >= 0.9


@pytest.mark.parametrize("page, kept", [
    (f"<div id=top><a href=/>Home</a></div><h1>River</h1><p>{LINKED}</p><p>{LINKED * 3}</p><p>{LINKED * 5}</p>", 4),
    (f"<div><a href=/>Home</a> <a href=/n>News</a></div><h1>Big news</h1><p>{PROSE * 3}</p><p>{PROSE * 5}</p>", 3),
    (f"<article><h1>Shares</h1><p>{PROSE * 3}</p><p class='share-price'>Shares rose to 12.</p><p>{PROSE}</p></article>", 4),
    (f"<h1>News of today</h1><p>{PROSE * 3}</p><p>{PROSE * 5}</p><ol class='commentlist'><li>{PROSE}</li></ol>"
     f"<div class=userComments><p>{PROSE}</p></div>", 3),
    (f"<h1>News of today</h1><p>{PROSE * 3}</p><p>{PROSE * 5}</p><div id=bottom>Copyright 2024 Example. All rights reserved.</div>", 3),
    (f"<article><h1>News of today</h1><p>{PROSE * 3}</p><p>All rights reserved.</p></article><footer>&copy; Example</footer>", 3)])
def test_page_layouts(page, kept):
    # made-up pages, in which the first blocks but for the menu are the article
    blocks = [re.sub(r"<[^>]+>", "", found).strip() for found in re.findall(r"<(?:h1|p)[^>]*>(.*?)</(?:h1|p)>", page)]
    assert main_text(page, block_tree()).split("\n") == blocks[:kept]


def test_empty_tables_and_clashing_columns(spark, scratch):
    # every table has further columns named like results
    more = ", text_ string, n_chars string, ids string, rank string, score string, start string, conversation_id string"

    def table(schema, row):
        rows = spark.createDataFrame([row + ("clash",) * 7], schema + more)
        return rows.limit(0), rows

    byte_level = bpe.read_vocabulary(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for pages, count in zip(table("page_id long, url string, html string", (1, "u", "<p>A page</p>")), (0, 1)):
        assert extract_main_text(pages).count() == count
    for documents, count in zip(table("doc_id long, text string", (1, "a text")), (0, 1)):
        assert bpe.encode_documents(documents.drop("ids"), byte_level).count() == count
        tokenized = token_files.tokenize(documents, os.path.join(FOLDER, "word_bpe_49k.json"), 1, "<u2").checkpoint()
        token_files.write_token_files(tokenized, f"{scratch}/files{count}", "<u2")
        assert token_files.read_token_files(spark, f"{scratch}/files{count}").count() == count
    for messages, count in zip(table("message_id long, text string", (1, "Hello")), (0, 1)):
        assert quotes.link_conversations(messages).count() == count
    for vectors in table("vec_id long, vector array<double>", (1, [1.0, 2.0])):
        assert neighbours.nearest_neighbours(vectors, vectors).count() == 0


def test_conversations_from_quotes(spark):
    # made-up mail
    rows = [(1, "Shall we meet?\n\nI am free on Monday."), (2, "Another topic"), (3, "On Monday, A wrote:\n> Shall  we meet?\n> \nYes!"),
            (4, "> > Shall we meet?\n> Yes!\nWhere?"), (5, "> never written\nLost"), (6, None), (7, "> ANOTHER topic\nMe too"),
            (8, "> > I am free on Monday.\n> gone\nGood")]
    got = quotes.link_conversations(spark.createDataFrame(rows, "message_id long, text string")).orderBy("message_id").collect()
    assert [(r.conversation_id, r.depth, r.parent_id) for r in got] == [
        (1, 0, None), (2, 0, None), (1, 1, 1), (1, 2, 3), (5, 0, None), (6, 0, None), (2, 1, 2), (1, 1, 1)]
    assert [r.text for r in got][2:5] == ["Yes!", "Where?", "Lost"]


def test_pipeline_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, sizes = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        sizes.append(docs.select("doc_id").distinct().count())
    assert 100 < sizes[1] < sizes[0] < 200 and sizes[2] == sizes[1]
    assert docs.where("text rlike '[0-9a-f]{32}'").count() == 0
    assert corpus_pipeline.run(spark, folder).where("n_tokens > 0").count() == docs.count()
