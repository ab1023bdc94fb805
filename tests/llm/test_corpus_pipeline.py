"""End-to-end pipeline tests with cases injected for each stage. The toxic term is a synthetic placeholder."""

import corpus_pipeline
from tests.llm.corpus import documents, generate_text
from tocsin.session import materialize, create_small_table


def write_corpus_tables(spark, data_dir, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_small_table(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    create_small_table(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for seed, lang in enumerate(["north", "south"] * 40)
    ]
    clean_rows += [
        (80, generate_text(80, 30_000), None),
        (None, generate_text(81, 60), "north"),
    ]
    expected_drops = {
        "toxicity": [
            (seed, f"{generate_text(seed, 60)} grobnik", "north")
            for seed in range(100, 120)
        ],
        "language_id": [
            (200, None, "north"),
            (201, ""),
            (202, "12!", "south"),
            (203, generate_text(0, 50, "east")),
        ],
        "simhash_near_dedup": [
            (300, clean_rows[0][1].upper(), "north"),
            (301, clean_rows[80][1] + " the end", "north"),
        ],
        "decontamination": [
            (400, f"{generate_text(400, 50)} {generate_text(999, 20)}", "north")
        ],
        "packing": [],
    }
    labels = [
        (seed, seed % 2 or None, int(seed >= 100))
        for seed in [*range(50), *range(100, 112)]
    ]
    rows = [
        *clean_rows,
        clean_rows[1],
        *(row for stage_rows in expected_drops.values() for row in stage_rows),
    ]
    data_dir = write_corpus_tables(
        spark, tmp_path, rows, labels, [(1, generate_text(999, 30))]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, data_dir))
        dropped_ids = {row.doc_id for row in docs.collect()} - {
            row.doc_id for row in output_df.collect()
        }
        assert dropped_ids == {doc_id for doc_id, *_ in expected_drops[name]} and (
            name == "packing" or output_df.columns == docs.columns
        )
        docs = output_df
    assert docs.filter("start = 0").count() == len(clean_rows)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
