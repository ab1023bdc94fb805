"""Test cross-parsing against a brute-force substring search, and language identification accuracy on held-out texts."""

import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_sorted_tuples
from tocsin.llm import queries
from tocsin.llm.language_id import (
    BLOCK_BYTES,
    LanguageProfile,
    LanguageModel,
    keep_known_languages,
    train_language_model,
    normalise,
    build_suffix_automaton,
)


def normalised(text):
    return normalise(pa.array([text]))[0].tobytes()


def brute_force_phrases(text, sample):
    phrase_count, phrase = 0, None
    for offset in range(len(text)):
        byte = text[offset : offset + 1]
        if offset % BLOCK_BYTES and phrase + byte in sample:
            phrase += byte
        else:
            phrase_count, phrase = phrase_count + 1, byte
    return phrase_count


def test_phrase_counts_match_substring_search():
    samples = [normalised(generate_text(0, 400, lang)) for lang in SYLLABLES] + [
        b" ",
        b" again again x ",
    ]
    model = LanguageModel(
        tuple(
            LanguageProfile("any", len(sample), build_suffix_automaton(sample))
            for sample in samples
        )
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(seed, 500, lang) for seed in (0, 1) for lang in SYLLABLES
    ]
    expected = [
        [brute_force_phrases(normalised(text), sample) for text in texts]
        for sample in samples
    ]
    assert model.phrase_counts(pa.array(texts))[0].tolist() == expected
    assert normalised("It's  12 ÉTÉ!") == " it s été ".encode()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = to_sorted_tuples(queries.document_languages(spark, sample_dir))
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, predicted, _ in predictions
        if held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert (
        0.2 < len(is_correct) / len(predictions) < 0.3
        and sum(is_correct) / len(is_correct) > 0.98
    )


def test_handles_imbalanced_samples_edge_cases_and_unknown_scripts(spark):
    labelled = [(seed, generate_text(seed, 300), "north") for seed in range(60)] + [
        (None, generate_text(0, 60, "south"), "south")
    ] * 2
    labelled += [
        (70, "z", "tiny"),
        (71, None, "none"),
        (72, "123", "digits"),
        (73, generate_text(0, 99, "east"), None),
    ]
    model = train_language_model(documents(spark, labelled), sample_bytes=8000)
    assert [
        (language.name, language.sample_bytes <= 8000) for language in model.languages
    ] == [(name, True) for name in ("north", "south", "tiny")]
    corpus = documents(
        spark,
        [
            *edge_case_rows(),
            (100, generate_text(9, 20, "south")),
            (101, generate_text(9, 20, "east")),
        ],
    )
    predictions = {
        row.text: row.verdict
        for row in corpus.withColumn("verdict", model.identify("text")).collect()
    }
    assert [
        text for text, prediction in predictions.items() if prediction[:2] == ("und", 0)
    ] == [*EDGE_CASE_TEXTS[:3], "12 34 !?"]
    assert (
        predictions[EDGE_CASE_TEXTS[-1]].lang,
        predictions[generate_text(9, 20, "south")].lang,
    ) == ("north", "south")
    filtered_df = keep_known_languages(corpus, model)
    ids = [row.doc_id for row in filtered_df.collect()]
    assert filtered_df.columns == corpus.columns and ids.count(77) == 2
    assert {None, 100} <= set(ids) and {-10, 101}.isdisjoint(ids)


def test_breaks_ties_alphabetically_by_language(spark):
    corpus = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert tuple(
        corpus.select(train_language_model(corpus).identify("text")).first()[0]
    )[:2] == ("a", 0.5)


def test_language_is_undetermined_without_training_labels(spark):
    model = train_language_model(documents(spark, []))
    corpus = documents(spark, [(1, "words"), (2, "12")])
    assert (
        to_sorted_tuples(corpus.select(model.identify("text")["lang"]))
        == [("und",)] * 2
    )
    assert to_sorted_tuples(keep_known_languages(corpus, model).select("doc_id")) == [
        (1,)
    ]
