from zlib import crc32

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    items,
    generate_text,
    generate_toxic_text,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_tuples
from tests.support.failures import losing_shuffles
from tests.support.rows import make_dataframe

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 40 + doc_id % 100) for doc_id in range(300)}
CLEAN_DOCS |= {
    300: f"{generate_text('long', 3000)} {BENCHMARK_ITEM}",
    301: None,
    None: generate_text("nameless", 50),
}
TOXIC_DOCS = {400 + seed: generate_toxic_text(f"rude{seed}") for seed in range(90)}
DUPLICATE_DOCS = {
    500: CLEAN_DOCS[1],
    501: replace_random_words(CLEAN_DOCS[99], 1, 1),
    502: "",
}
CONTAMINATED_DOCS = {600: f"{generate_text('leak', 100)} {BENCHMARK_ITEM}"}


def write_data_folder(data_dir, texts, toxic_docs=TOXIC_DOCS):
    rows = [
        (doc_id, text, {0: "books", 1: None}.get(i % 10, "web"))
        for i, (doc_id, text) in enumerate(texts.items())
    ]
    tables = {
        "documents": make_dataframe(
            rows + rows[:2], doc_id="bigint", text="string", source="string"
        ),
        "labels": make_dataframe(
            [(doc_id, int(doc_id in toxic_docs)) for doc_id in texts],
            doc_id="bigint",
            toxic="int",
        ),
        "benchmark": items([BENCHMARK_ITEM, None]),
    }
    tables["documents"] = with_conflicting_columns(tables["documents"])
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def web_share(rows):
    token_counts = [(row.source, len((row.text or "").split()) + 1) for row in rows]
    total = sum(count for _, count in token_counts)
    return (
        sum(count for source, count in token_counts if source == "web") / total,
        total,
    )


def test_pipeline_chains_stages_and_recovers_from_shuffle_loss(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs[name] = docs.collect()

    def get_doc_ids(stage_name):
        return sorted((row.doc_id for row in stage_outputs[stage_name]), key=str)

    assert get_doc_ids("toxicity") == sorted(
        [0, 1, *CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS], key=str
    )
    assert get_doc_ids("near_duplicates") == sorted(
        [*CLEAN_DOCS, *CONTAMINATED_DOCS], key=str
    )
    assert get_doc_ids("decontamination") == sorted(CLEAN_DOCS, key=str)
    (share_before, input_tokens), (share_after, sampled_tokens) = map(
        web_share, (stage_outputs["decontamination"], stage_outputs["mixing"])
    )
    assert share_after < share_before
    assert sampled_tokens == pytest.approx(0.8 * input_tokens, rel=0.07)
    assert all(
        row[name] == "mine"
        for row in stage_outputs["mixing"]
        for name in CONFLICTING_COLUMNS
    )
    assert (
        get_doc_ids("sharding")
        == get_doc_ids("mixing")
        == sorted(set(get_doc_ids("mixing")), key=str)
    )
    assert {row.shard for row in stage_outputs["sharding"]} == set(range(8))

    shard_columns = ("doc_id", "shard", "slot")
    with losing_shuffles(spark):
        corpus_pipeline.main([data_dir, f"{data_dir}/shards"])
    assert to_sorted_tuples(
        spark.read.parquet(f"{data_dir}/shards"), *shard_columns
    ) == to_sorted_tuples(docs, *shard_columns)


@pytest.mark.parametrize(("web", "kept"), [(0, 0), (100, 100), (121, 110)])
def test_mixing_downsamples_only_as_required_by_weights(spark, web, kept):
    rows = [
        (doc_id, "word", source)
        for doc_id, source in enumerate(["books"] * 100 + ["web"] * web)
    ]
    docs = make_dataframe(rows, doc_id="bigint", text="string", source="string")
    sources = [row.source for row in corpus_pipeline.mix(spark, docs, "").collect()]
    assert (sources.count("books"), sources.count("web")) == (100, kept)


def test_toxicity_stage_trains_on_labels_held_out_by_report(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(400, 700) if crc32(str(doc_id).encode()) % 3 == 1
    ]
    toxic_docs = {
        doc_id: generate_toxic_text(f"rude{doc_id}") for doc_id in held_out_ids
    }
    data_dir = write_data_folder(tmp_path, CLEAN_DOCS | toxic_docs, toxic_docs)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    filtered_df = corpus_pipeline.remove_toxic(spark, docs, data_dir)
    assert {row.doc_id for row in filtered_df.collect()} == set(CLEAN_DOCS)


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path, {})).collect() == []
