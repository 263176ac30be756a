"""Tests for the trained models, evaluated on held-out labels."""

import re
from collections import Counter, defaultdict
from statistics import mean

import pytest

from callweave.learning import ratings, speakers, topics
from callweave.learning.text_model import TextModel, train_and_predict
from callweave.plans import learning
from callweave.plans.sql import statement
from tests.awkward_tables import write_tables
from tests.compare import run_sql, read_table_rows
from tests.fakes import call, make_df


def read_current_calls(data_dir, label_col="intent_label", label_filter="true"):
    """Return current calls with a transcript and their latest valid label, keyed by audio file."""
    sql = f"""
        SELECT audiofile, conversation, label,
            CASE WHEN id IS NULL THEN 'unlabelled' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END
                AS split
        FROM ({statement("latest_call_versions")})
        LEFT JOIN (
            SELECT audiofile, max(review_id) AS id, arg_max({label_col}, review_id) AS label
            FROM call_reviews WHERE {label_col} IS NOT NULL AND {label_filter} GROUP BY audiofile
        ) USING (audiofile)
        WHERE conversation IS NOT NULL
    """
    return {row["audiofile"]: row for row in run_sql(sql, data_dir).to_pylist()}


def held_out(rows, calls):
    """Validate the prediction rows and return (prediction, label) pairs for the test split."""
    assert sorted((row[0], row[1]) for row in rows) == sorted(
        (audiofile, record["split"]) for audiofile, record in calls.items()
    )
    prediction_by_text = {}
    assert all(
        prediction_by_text.setdefault(calls[row[0]]["conversation"], row[2]) == row[2]
        for row in rows
    )
    return [
        (row[2], calls[row[0]]["label"]) for row in rows if row.data_split == "test"
    ]


def accuracy(pairs):
    return mean(predicted == label for predicted, label in pairs)


def error_relative_to_mean_baseline(rows, calls):
    baseline = mean(
        record["label"] for record in calls.values() if record["split"] == "train"
    )
    pairs = held_out(rows, calls)
    mae = mean(abs(predicted - label) for predicted, label in pairs)
    return mae / mean(abs(baseline - label) for _, label in pairs)


def test_intent_accuracy(spark, sample_dir):
    rows = learning.learn_call_intent(spark, sample_dir).collect()
    assert accuracy(held_out(rows, read_current_calls(sample_dir))) >= 0.75
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_sentiment_beats_mean_baseline(spark, sample_dir):
    rows = learning.learn_sentiment(spark, sample_dir).collect()
    calls = read_current_calls(
        sample_dir, "sentiment_label", "sentiment_label BETWEEN -1 AND 1"
    )
    assert error_relative_to_mean_baseline(rows, calls) <= 0.85
    assert all(-1 <= row.predicted_sentiment <= 1 for row in rows)


def test_call_quality_accuracy(spark, sample_dir):
    rows = learning.learn_call_quality(spark, sample_dir).collect()
    calls = read_current_calls(
        sample_dir, "quality_label", "quality_label IN ('Good', 'Average', 'Poor')"
    )
    assert accuracy(held_out(rows, calls)) >= 0.55
    assert {row.predicted_quality for row in rows} == {"Good", "Average", "Poor"}


def test_first_call_resolution_accuracy(spark, sample_dir):
    rows = learning.learn_first_call_resolution(spark, sample_dir).collect()
    pairs = held_out(rows, read_current_calls(sample_dir, "resolved_label"))
    assert accuracy((probability >= 0.5, label) for probability, label in pairs) >= 0.75
    assert all(0.01 <= row.first_call_resolution <= 0.99 for row in rows)


def test_promoter_score_beats_mean_baseline(spark, sample_dir):
    rows = learning.learn_promoter_score(spark, sample_dir).collect()
    calls = read_current_calls(
        sample_dir, "promoter_label", "promoter_label BETWEEN 10 AND 100"
    )
    assert error_relative_to_mean_baseline(rows, calls) <= 0.8
    assert all(10 <= row.predicted_promoter <= 100 for row in rows)


def test_ignores_invalid_labels(spark, awkward_dir):
    rows = learning.learn_sentiment(spark, awkward_dir).collect()
    held_out(
        rows,
        read_current_calls(
            awkward_dir, "sentiment_label", "sentiment_label BETWEEN -1 AND 1"
        ),
    )
    assert all(-1 <= row.predicted_sentiment <= 1 for row in rows)


@pytest.mark.parametrize(
    ("learn", "expected"),
    [
        (ratings.intents, ("File Claim", 1.0)),
        (ratings.quality_ratings, ("Poor",)),
        (ratings.resolution_chances, (0.99,)),
        (ratings.sentiments, (0.0,)),
    ],
)
def test_trains_on_single_example_unless_held_out(spark, tmp_path, learn, expected):
    calls_df = make_df(spark, "raw_calls", [call("a", ""), call("b", "Other words.")])
    labels = {
        "intent_label": "File Claim",
        "quality_label": "Poor",
        "resolved_label": True,
        "sentiment_label": 0.0,
    }
    for review_id, expected_prediction in ((1, expected), (5, (None,) * len(expected))):
        reviews_df = make_df(
            spark,
            "call_reviews",
            [{"review_id": review_id, "audiofile": "a", **labels}],
        )
        rows = learn(calls_df, reviews_df, str(tmp_path / str(review_id))).collect()
        assert [tuple(row)[2:] for row in rows] == [expected_prediction] * 2


def test_speaker_roles_cover_every_sentence(spark, data_dir, sample_dir):
    rows = learning.learn_speaker_roles(spark, data_dir).collect()
    expected = [
        (audiofile, sentence_no, sentence)
        for audiofile, record in read_current_calls(data_dir).items()
        if "\n" not in record["conversation"]
        and (text := record["conversation"].strip(" \t\r"))
        for sentence_no, sentence in enumerate(re.split(r"(?<=[.!?]) +", text), start=1)
    ]
    assert sorted(tuple(row)[1:4] for row in rows if row.sample_id is None) == sorted(
        expected
    )
    roles = {"representative", "customer"}
    labels = {
        row["sample_id"]: row["role_label"]
        for row in read_table_rows(data_dir, "speaker_samples")
        if row["sample_id"] % 5 == 0
        and row["sentence"] is not None
        and row["role_label"] in roles
    }
    predictions = {
        row.sample_id: row.predicted_role for row in rows if row.sample_id is not None
    }
    assert (
        predictions.keys() == labels.keys()
        and {row.predicted_role for row in rows} <= roles
    )
    if data_dir == sample_dir:
        assert (
            accuracy(
                (predictions[sample_id], labels[sample_id]) for sample_id in labels
            )
            >= 0.75
        )


def test_text_model_does_not_cap_vocabulary_or_class_count(spark, tmp_path, caplog):
    examples_df = spark.range(1_100).selectExpr(
        "transform(sequence(1, 9), n -> concat(id, '-', n)) AS terms",
        "string(id) AS label",
    )
    model = TextModel(str(tmp_path / "model"), penalty=0.1, max_iterations=6)
    predictions_df = train_and_predict(model, examples_df, examples_df)
    assert predictions_df.filter("prediction <> label").count() == 0
    assert "not converged" in caplog.text


def test_recovers_speakers_from_transcripts_without_line_breaks(
    spark, sample_dir, tmp_path
):
    calls = run_sql(statement("latest_call_versions"), sample_dir).to_pylist()
    lines_by_call = {}
    for record in calls[::4]:
        text = record["conversation"] or ""
        if (
            re.fullmatch(r"(?:[^\s:][^\n:]*[.!?]\n){3,}[^\s:][^\n:]*", text)
            and len(text) < 2_000
        ):
            lines_by_call[record["audiofile"]] = text.split("\n")
            record["conversation"] = text.replace("\n", " ")
    tables = {
        "raw_calls": calls,
        "speaker_samples": read_table_rows(sample_dir, "speaker_samples"),
    }
    rows = learning.label_run_on_calls(spark, write_tables(tmp_path, tables)).collect()
    pairs = []
    for row in (row for row in rows if row.audiofile in lines_by_call):
        header, _, _, *turns = row.dialogue.split("\n")
        representative = header.split(" ")[1]
        utterances = [turn.split(": ", 1) for turn in turns]
        predicted = [
            speaker == representative
            for speaker, text in utterances
            for _ in text.split()
        ]
        original_lines = lines_by_call.pop(row.audiofile)
        expected = [
            i % 2 == 0 for i, line in enumerate(original_lines) for _ in line.split()
        ]
        pairs += zip(predicted, expected, strict=True)
    assert not lines_by_call and len(pairs) > 5_000 and accuracy(pairs) >= 0.95


def test_builds_dialogue_with_speaker_names_from_roles(spark):
    # Synthetic call data.
    sentences = [
        ("a", 4, "My name is Bo Lind.", "customer"),
        ("a", 1, "Hello?", "customer"),
        ("a", 3, "Go ahead.", "representative"),
        ("a", 2, "This is Ana.", "representative"),
        (None, None, "A held-out sample.", "customer"),
    ]
    schema = "audiofile STRING, sentence_no INT, sentence STRING, predicted_role STRING"
    [row] = speakers.dialogues_from_roles(make_df(spark, schema, sentences)).collect()
    assert row.turn_count == 3
    assert row.dialogue == (
        "Representative: Ana\nCustomer: Bo Lind\n\n"
        "Bo: Hello?\nAna: This is Ana. Go ahead.\nBo: My name is Bo Lind."
    )


def test_topic_purity_against_intent_labels(spark, sample_dir):
    calls = read_current_calls(sample_dir)
    clusters = defaultdict(list)
    for row in learning.discover_call_topics(spark, sample_dir).collect():
        clusters[row.topic_no, row.topic_words].append(calls.pop(row.audiofile))
    assert not any(
        char.isalpha() for record in calls.values() for char in record["conversation"]
    )
    assert len(clusters) == len(
        {topic_no for topic_no, _ in clusters} & set(range(1, 13))
    )
    label_counts = [
        Counter(record["label"] for record in cluster if record["label"])
        for cluster in clusters.values()
    ]
    majority_count = sum(max(counts.values(), default=0) for counts in label_counts)
    assert majority_count >= sum(map(Counter.total, label_counts)) / 2
    for (_, topic_words), cluster in clusters.items():
        vocabulary = set(
            re.findall(
                r"[^\W\d_]+",
                " ".join(record["conversation"] for record in cluster).lower(),
            )
        )
        assert (
            1 <= len(topic_words.split()) <= 5
            and set(topic_words.split()) <= vocabulary
        )


@pytest.mark.parametrize(
    "texts", [["Same.", "Same.", "42"], ["a", "b", "c", "d e", "?"]]
)
def test_assigns_topics_on_small_datasets(spark, texts):
    calls_df = make_df(
        spark, "raw_calls", [call(str(n), text) for n, text in enumerate(texts)]
    )
    rows = topics.cluster_call_topics(calls_df).collect()
    assert len(rows) == len(texts) - 1 and all(row.topic_words for row in rows)
