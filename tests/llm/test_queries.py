"""The queries and the chain of stages over small tables. All texts, labels and benchmark items are made up."""

import hashlib
import random
import zlib

import corpus_pipeline
from defectscope.llm import minhash, mixing, queries, token_blocks
from defectscope.sinks.tables import run_folder

DOCUMENTS = "doc_id long, source string, text string, _row string, _key int"


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def texts(draw, n):
    """Documents of which every fifth has a made-up insult, and their labels."""
    words = [f"word{i}" for i in range(400)]
    for i in range(n):
        text = draw.choices(words, k=40)
        if i % 5 == 0:
            text[draw.randrange(40)] = draw.choice(["grumbo", "flarkent"])
        yield i, " ".join(text), int(i % 5 == 0)


def write(spark, folder, rows, labels, items=()):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_labels_of_held_out_documents_change_no_score(spark, scratch):
    made = list(texts(random.Random(3), 600))
    rows = [(i, "s", text, None, 0) for i, text, _ in made] + [(None, "s", "grumbo", None, 0), (900, None, None, None, 0)]
    scores = []
    for name, flip in (("a", 0), ("b", 1)):
        folder = write(spark, f"{scratch}/{name}", rows, [(i, toxic ^ (flip & held_out(i))) for i, _, toxic in made])
        found = queries.document_toxicity(spark, folder)
        assert found.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
        scores.append({r.doc_id: r for r in found.collect()})
    assert scores[0] == scores[1] and len(scores[0]) == len(rows)
    assert all(r.held_out == held_out(i) for i, r in scores[0].items() if i is not None)
    assert all(r.predicted == int(r.score >= 0.5) for r in scores[0].values())
    wrong = [i for i, _, toxic in made if held_out(i) and scores[0][i].predicted != toxic]
    assert len(wrong) <= 1


def test_hashes_of_what_is_left(spark, scratch):
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [(1, "s", f"one {passage}", None, 0), (2, "s", f"{passage} zwei é", None, 0), (3, "s", None, None, 0)]
    folder = write(spark, scratch, rows, [(1, 0)])
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    size = len(passage)
    assert sorted(map(tuple, queries.documents_without_repeats(spark, folder).collect())) == [
        (1, size + 4, size, 1, sha("one ")), (2, size + 8, size, 1, sha(" zwei é")), (3, 0, 0, 0, sha(""))]
    assert sorted(map(tuple, queries.documents_without_repeated_windows(spark, folder).collect())) == [
        (1, 61, 0, sha(f"one {passage}")), (2, 62, 60, sha("zwei é")), (3, 0, 0, sha(""))]


def test_stages_keep_columns_that_bear_working_names(spark):
    rows = [(1, "s", "a b c d e f", "x", 1), (2, "s", "a b c d e f", "y", 2), (None, "s", "a b c d e f", "z", 3), (4, None, None, None, 4)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    kept = minhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[3]}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)


def test_pipeline_drops_what_each_stage_is_for(spark, scratch):
    draw = random.Random(4)
    made = list(texts(draw, 600))
    item = " ".join(f"question{i}" for i in range(12))
    clean = [(i, text) for i, text, toxic in made if not toxic]
    copy = clean[0][1] + " more"
    rows = [(i, "s", text, None, 0) for i, text, _ in made]
    rows += [(1000, "s", copy, None, 0), (1001, "s", f"{clean[1][1][:40]} {item} end", None, 0), (1002, "s", None, None, 0)]
    folder = write(spark, scratch, rows, [(i, toxic) for i, _, toxic in made], [(1, item), (2, None)])
    stored = corpus_pipeline.run(spark, folder)
    stored.write.parquet(blocks := run_folder(spark, "blocks"))
    left = {r.doc_id for r in token_blocks.read_token_ids(spark, blocks).collect()}
    assert left == {i for i, _ in clean} | {1002}
