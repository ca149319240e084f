"""Per-stage and end-to-end tests for the corpus pipeline."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from casetide.llm import jobs
from casetide.llm.storage import stored
from casetide.session import get_shared_folder
from casetide.sources import files
from tests.llm import corpus
from tests.llm.corpus import replace_random_words, generate_text

DOCUMENTS_SCHEMA = pa.schema(
    dict(doc_id="int64", text="string", lang="string", source="string", n_chars="int64")
)
LABELS_SCHEMA = pa.schema(dict(doc_id="int64", quality="int32"))


def write_corpus(corpus_dir, texts: list[tuple], labels: list[tuple]) -> str:
    docs = [
        (i, text, ["en", None][(i or 0) % 2], "crawl", len(text or ""))
        for i, text in texts
    ]
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, docs),
        ("labels", LABELS_SCHEMA, labels),
    ):
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, true_ids):
    clean = {i: generate_text(i, 200) for i in range(100)}
    # Synthetic, deliberately corrupted text.
    corrupted = {
        i: generate_text(i, 200).upper().replace(" ", "$$$ ") for i in range(100, 140)
    }
    duplicates = {200: clean[1], 201: replace_random_words(clean[2], 0, 2)}
    passage = " ".join(clean[3].split()[20:90])
    partial_duplicates = {300: f"{generate_text(300, 90)} x {passage} y", 301: passage}
    edge_cases = [
        (None, generate_text("no id", 50)),
        (400, None),
        (401, ""),
        (5, clean[5]),
    ]
    labels = [(i, int(i in clean)) for i in [*clean, *corrupted] if i % 4]
    corpus_dir = write_corpus(
        tmp_path,
        [*(clean | corrupted | duplicates | partial_duplicates).items(), *edge_cases],
        labels,
    )

    docs = jobs.read_table(spark, corpus_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == jobs.read_table(spark, corpus_dir, "documents").dtypes
        docs = stored(
            stage(
                spark,
                corpus.add_conflicting_columns(docs, "score", "kept", "epoch"),
                corpus_dir,
            )
        )
        results.append(docs.collect())
    filtered, deduplicated, passages_removed, mixed, encoded = results

    expected_ids = {*clean, *partial_duplicates, None, 400, 401}
    assert {row.doc_id for row in filtered} == expected_ids | duplicates.keys()
    assert {row.doc_id for row in deduplicated} == expected_ids and len(
        deduplicated
    ) == len(expected_ids)
    expected_texts = clean | dict(edge_cases) | {300: f"{generate_text(300, 90)} x y"}
    assert {row.doc_id: row.text for row in passages_removed} == expected_texts
    assert all(row.n_chars == len(row.text or "") for row in passages_removed)
    assert set(mixed) < set(passages_removed) and len(set(mixed)) < len(mixed)
    assert sum(row.lang == "en" for row in mixed) > 0.9 * len(mixed)
    assert len(encoded) == len(mixed)
    for row in encoded:
        assert row.token_ids == true_ids(expected_texts[row.doc_id])
        assert (
            row.decoded_sha256
            == sha256(expected_texts[row.doc_id].encode()).hexdigest()
        )


def test_preserves_very_long_text_and_removes_its_duplicates(spark, tmp_path):
    long_text = generate_text("long", 60_000)
    unique_text = generate_text("own", 500)
    texts = {i: generate_text(i, 200) for i in range(0, 80, 2)}
    # Synthetic, deliberately corrupted text.
    corrupted = {
        i: generate_text(i, 200).upper().replace(" ", "$$$ ")
        for i in range(100, 140, 2)
    }
    labels = [(i, int(i in texts)) for i in texts | corrupted]
    suffix = " ".join(long_text.split()[-2000:])
    texts |= {
        200: long_text,
        202: replace_random_words(long_text, 0, 50),
        204: f"{unique_text} x\n{suffix}",
    }
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [*(texts | corrupted).items()], labels)
    )
    digests = dict(
        result.filter("doc_id >= 200").select("doc_id", "decoded_sha256").collect()
    )
    expected = {200: long_text, 204: f"{unique_text} x"}
    assert digests == {
        i: sha256(text.encode()).hexdigest() for i, text in expected.items()
    }


def test_tokenize_handles_null_empty_and_very_long_texts(spark, true_ids):
    texts = [None, "", generate_text("long", 100_000)]
    encoded = corpus_pipeline.tokenize(
        spark, corpus.create_df(spark, enumerate(texts)), ""
    )
    assert [row.token_ids for row in encoded.orderBy("doc_id").collect()] == [
        *map(true_ids, texts)
    ]


def test_empty_corpus_returns_no_rows_and_cleans_up_intermediate_output(
    spark, tmp_path
):
    initial_entries = set(files.list_names(spark, get_shared_folder(spark)))
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert result.columns[0] == "doc_id" and result.collect() == []
    assert (
        len(set(files.list_names(spark, get_shared_folder(spark))) - initial_entries)
        == 1
    )
