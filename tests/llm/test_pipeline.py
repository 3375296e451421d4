from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows, collect_sorted_rows

# Dummy value, not a real credential.
SECRET = "made-up-for-the-test"


def raw_documents():
    langs = list(SYLLABLES)
    sources = ["hot", "a", "hot", None, "hot", "hot"]
    rows = [
        (n, generate_text(n, 60, langs[n % 4]), langs[n % 4], sources[n % 6])
        for n in range(120)
    ]
    rows += [(200, None, "en", "a"), (201, "", "en", "a"), (202, "1 2 3 !", None, "a")]
    rows += [rows[1], (210, f" {rows[1][1]}", "de", "a")]
    rows += [
        (220, generate_text(7, 40_000), None, "a"),
        (221, generate_text(7, 40_000) + " more", "en", "a"),
    ]
    return [*rows, (230, f"{generate_text(230)} password={SECRET}", "en", None)]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS, raw_documents()), "position", "score"
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], "").coalesce(1).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    _, filtered, deduplicated, redacted, mixed, encoded = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    def collect_ids(df):
        return [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]

    assert collect_ids(filtered) == sorted([*range(120), 1, 210, 220, 221, 230])
    assert collect_ids(deduplicated) == collect_ids(redacted) == [*range(120), 220, 230]
    text, n_chars = redacted.where("doc_id = 230").select("text", "n_chars").first()
    assert text == f"{generate_text(230)} password=[SECRET]" and n_chars == len(text)
    source_order = [source for (source,) in collect_rows(mixed, "source")]
    assert Counter(source_order) == {"hot": 41, "a": 21, None: 21}
    assert all(
        abs(source_order[:length].count("hot") - length * 41 / 83) < 1
        for length in range(83)
    )
    assert collect_ids(encoded) == collect_ids(mixed) and set(
        collect_rows(encoded, "round_trip")
    ) == {(True,)}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_df(spark, DOCUMENTS, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "ids" in result.columns and result.count() == 0
