"""End-to-end pipeline test on a synthetic corpus that gives each stage something to remove."""

import corpus_pipeline
from eventmill.llm.tokenization import decode_documents, load_encoder
from eventmill.sources.tables import create_small_dataframe, write_table
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_text(100, 400)
    question = generate_text(101, 25)
    clean_texts = [generate_text(seed, 200) for seed in range(12)]
    texts = [
        *(f"{text}\n{footer}" for text in clean_texts),
        "12 34 56",
        # Duplicates the first document only after line dedup removes that document's footer.
        clean_texts[0].upper(),
        f"{generate_text(102, 90)} {question} {generate_text(103, 90)}",
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    write_table(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA),
        f"{tmp_path}/documents.parquet",
    )
    write_table(
        create_small_dataframe(spark, [(0, question)], "item_id long, text string"),
        f"{tmp_path}/benchmark.parquet",
    )
    decoded_df = decode_documents(
        corpus_pipeline.run(spark, str(tmp_path)), load_encoder(spark)
    )
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, text.encode()) for doc_id, text in enumerate(clean_texts)
    ]
