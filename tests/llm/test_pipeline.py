"""The corpus pipeline on small made-up tables: each stage takes out what it is for and nothing else."""

from __future__ import annotations

import corpus_pipeline
from churnlens.session import materialize
from tests.llm.corpus import frame, prose

ITEM = prose(900, 30)


def documents():
    """Forty clean documents in two made-up languages, and what the stages should take out."""
    clean = [(i, prose(i, 80, "abcde" if i % 2 else "efghi"), "aa" if i % 2 else "bb") for i in range(40)]
    return [
        *clean,
        (50, clean[1][1].upper(), None),
        (51, clean[2][1].replace(" ", "  "), "bb"),
        (52, f"{prose(52, 40, 'abcde')} {ITEM} {prose(53, 40, 'abcde')}", None),
        (53, None, "aa"), (54, "", None), (55, "12 - 34", "bb"),
        (56, prose(56, 20_000, "abcde"), "aa"),
        clean[3],
        (None, prose(57, 60, "efghi"), None),
    ]


def write_tables(spark, folder, rows):
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")


def test_stages_take_out_copies_leaks_and_texts_without_language(spark, out_dir):
    write_tables(spark, out_dir, documents())
    docs = spark.read.parquet(f"{out_dir}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, out_dir))
        assert kept.columns == docs.columns
        before, after = ([r["doc_id"] for r in d.select("doc_id").collect()] for d in (docs, kept))
        for doc_id in after:
            before.remove(doc_id)
        gone.append(sorted(before))
        docs = kept
    assert gone == [[53, 54, 55], [1, 3], [51], [52]]

    tokens = {r["doc_id"]: r for r in corpus_pipeline.run(spark, out_dir).collect()}
    assert set(tokens) == {None, *range(40), 50, 56} - {1}
    assert all(r["exact"] and r["n_tokens"] == len(r["token_ids"]) > 0 for r in tokens.values())


def test_an_empty_corpus_stays_empty(spark, out_dir):
    write_tables(spark, out_dir, [])
    assert corpus_pipeline.run(spark, out_dir).count() == 0
