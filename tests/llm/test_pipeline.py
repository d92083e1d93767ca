import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.llm.piece_sampling import decode_pieces
from tests.llm.corpus import generate_text

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int64()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_corpus_tables(output_dir, **tables):
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_pipeline_applies_each_filter_and_encodes_remaining_documents(
    spark, tmp_path, piece_model
):
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(30)}
    # Deliberately corrupted text provides negative examples for learning the quality rules.
    corrupted = {
        doc_id: generate_text(doc_id, 80).replace(" ", "### ")
        for doc_id in range(30, 50)
    }
    question = generate_text("question", 20)
    unique_line = generate_text("own", 60)
    edge_cases = {
        50: "too short",
        51: None,
        52: f"{clean[0]}\n{unique_line}",
        53: clean[1],
        # Line dedup misses this duplicate because its line breaks differ, but word shingles still match.
        54: "\n".join(
            " ".join(clean[2].split()[start : start + 20]) for start in range(0, 80, 20)
        ),
        55: f"{generate_text('host', 60)} {question}",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(10, 45)]
    rows = [*(clean | corrupted | edge_cases).items(), (3, clean[3])]
    data_dir = write_corpus_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, question)]
    )
    encoded = corpus_pipeline.run(spark, data_dir)
    decoded = decode_pieces(encoded, piece_model, ["doc_id"]).collect()
    assert sorted(map(tuple, decoded)) == sorted(
        [*clean.items(), (52, unique_line)] * 3
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_tables(tmp_path)).isEmpty()
