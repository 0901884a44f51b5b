import random

import pytest

from tallystar.errors import SettingsError
from tallystar.llm import jobs
from tallystar.llm.language import fit_language_model, identify_languages
from tests.compare import bag, query, records
from tests.llm.corpus import make_dataframe, random_words

LABELLED_SCHEMA = "lang string, text string"

# The first language is written in two scripts, which a single centroid cannot represent.
ALPHABETS = [("two", "abcdefg"), ("two", "абвгдеж"), ("one", "efghijk")]


def text(seed: int, alphabet: str, n_words: int = 60) -> str:
    return " ".join(random_words(random.Random(seed), n_words, alphabet))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, text(n, alphabet, 5 + n))
        for lang, alphabet in ALPHABETS
        for n in range(60)
    ]
    rows += [("one", text(100 + n, "abcdefg")) for n in range(5)]
    rows += [
        (None, "zzz"),
        ("one", None),
        ("digits", "123"),
        *[("one", "eee fff")] * 300,
    ]
    return make_dataframe(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_fits_centroid_per_script_despite_label_noise_and_duplicates(model):
    assert set(model.languages) == {"one", "two"}
    for lang, alphabet in ALPHABETS:
        predicted, score, rejected = model.predict(text(999, alphabet, 300), 0.6)
        assert (predicted, rejected) == (lang, False) and 0.9 < score <= 1


def test_rejects_out_of_distribution_text_but_accepts_short_text(model):
    assert model.predict(text(1, "uvwxyz"), 0.6)[2]
    assert not model.predict(text(1, "efghijk", 2), 0.6)[2]


def test_prediction_uses_full_text(model):
    mixed_text = f"{text(1, 'efghijk', 2000)} {text(2, 'абвгдеж', 50_000)}"
    assert model.predict(mixed_text, 0.6)[0] == "two"


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [(1, None), (2, ""), (3, "12 ?! ½"), (None, "HIJ KKH"), (None, "HIJ KKH")]
    documents = make_dataframe(spark, rows).selectExpr(
        "*", "'old' AS score", "7 AS `a.b`"
    )
    result = identify_languages(documents, model)
    assert result.columns == ["doc_id", "text", "a.b", "lang_pred", "score", "rejected"]
    assert bag(result, "lang_pred", "rejected") == {("und", True): 3, ("one", False): 2}
    assert identify_languages(make_dataframe(spark, []), model).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    first, second = (
        fit_language_model(labelled.repartition(n), sample_size=3) for n in (1, 5)
    )
    assert (
        first.languages == ["one", "two"]
        and (first.centroids == second.centroids).all()
    )
    with pytest.raises(SettingsError):
        fit_language_model(labelled, sample_size=1)


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(make_dataframe(spark, [], LABELLED_SCHEMA))
    assert model.predict("some words", 0.6) == ("und", 0.0, True)


def test_held_out_accuracy_on_sample_data(spark, sample):
    labels = dict(bag(query(sample, "SELECT doc_id, lang FROM documents")).keys())
    rows = records(jobs.document_languages(spark, sample))
    held_out = [row for row in rows if row["held_out"]]
    assert len(rows) == len(labels) and 0.2 < len(held_out) / len(rows) < 0.3
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) > 0.98 * len(held_out)
    assert sum(row["rejected"] for row in rows) < 0.01 * len(rows)
