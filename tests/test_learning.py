import hashlib
import re
from collections import Counter
from statistics import mean

import pytest

from hrefinery.learning import naive_bayes
from hrefinery.learning.sites import predict_categories, score_ad_sites
from hrefinery.plans.sites import learn_ad_sites, learn_site_category
from tests.helpers import get_query_plan, to_sorted_rows

TOPICS = {"Food": "recipes", "Sport": "scores", "Travel": "hotels"}
SITES = {f"site{i}.com": sorted(TOPICS)[i % 3] for i in range(90)}


def is_held_out(site: str) -> bool:
    return hashlib.md5(site.encode()).hexdigest()[0] in "0123"


@pytest.fixture(scope="module")
def links(frame):
    rows = [
        ("http://hub.com", f"http://www.{site}/{TOPICS[topic]}/x")
        for site, topic in SITES.items()
    ]
    edge_cases = [
        ("", "http://é"),
        ("http://co.uk", "http://10.0.0.1?"),
        ("http://unlinked.com", "http://co.uk"),
    ]
    return frame(rows * 2 + edge_cases, "source_url string, target_url string")


def test_category_predictions_ignore_held_out_labels(frame, links, suffixes):
    def get_predictions(directory_rows):
        return to_sorted_rows(
            predict_categories(
                links, suffixes, frame(directory_rows, "site_directory")
            ).drop("known_category")
        )

    predictions = get_predictions(
        [
            *SITES.items(),
            ("site1.com", ""),
            ("site1.com", None),
            ("unlinked.com", "Other"),
        ]
    )
    assert [row[:2] for row in predictions] == [
        (site, is_held_out(site)) for site in sorted([*SITES, "é", "10.0.0.1"])
    ]
    assert all(
        category == SITES.get(site, category) in TOPICS and 0 < confidence <= 1
        for site, _, category, confidence in predictions
    )
    assert (
        get_predictions(
            [
                (site, "Wrong" if is_held_out(site) else topic)
                for site, topic in SITES.items()
            ]
        )
        == predictions
    )


def test_predictions_are_null_without_training_labels(frame, links, suffixes):
    predictions_df = predict_categories(links, suffixes, frame([], "site_directory"))
    assert to_sorted_rows(
        predictions_df.select("predicted_category", "confidence").distinct()
    ) == [(None, 0.0)]


def test_ad_scores_ignore_held_out_labels(frame, links, suffixes):
    def get_scores(ad_sites):
        scores_df = score_ad_sites(
            links, suffixes, frame([(site,) for site in ad_sites], "ad_site string")
        )
        return dict(to_sorted_rows(scores_df.select("site", "ad_score")))

    ad_sites = [site for site, topic in SITES.items() if topic == "Sport"]
    scores = get_scores(ad_sites)
    assert min(scores[site] for site in ad_sites) > max(
        scores[site] for site in SITES.keys() - ad_sites
    )
    assert get_scores([site for site in ad_sites if not is_held_out(site)]) == scores
    assert set(get_scores([]).values()) == {0.0} and set(
        get_scores(scores).values()
    ) == {1.0}


def test_partition_count_scales_with_features_without_changing_predictions(
    spark, monkeypatch, without_broadcasts
):
    """Site 0 has more feature rows than the patched per-task limit."""
    features_df = spark.range(600).selectExpr(
        "string(if(id < 100, 0, id div 5)) AS site", "id % 100 AS feature"
    )
    labels_df = spark.range(20, 80).selectExpr(
        "string(id) AS site", "string(id % 4) AS label"
    )
    expected = dict(naive_bayes.classify(features_df, labels_df).collect())
    monkeypatch.setattr(naive_bayes, "_ROWS_PER_TASK", 20, raising=False)
    predictions_df = naive_bayes.classify(features_df, labels_df)
    assert (
        int(
            re.findall(
                r"hashpartitioning\(site#\d+, (\d+)\)", get_query_plan(predictions_df)
            )[-1]
        )
        >= 600 / 20
    )
    assert dict(predictions_df.collect()) == expected
    assert all(expected[str(site)][0].label == str(site % 4) for site in range(20, 120))


def test_held_out_accuracy_exceeds_majority_class_baseline(spark, tables):
    labeled_rows = (
        learn_site_category(spark, tables)
        .filter("known_category IS NOT NULL")
        .collect()
    )
    ((majority_class, _),) = Counter(
        row.known_category for row in labeled_rows if not row.held_out
    ).most_common(1)
    held_out = [row for row in labeled_rows if row.held_out]
    accuracy = mean(row.predicted_category == row.known_category for row in held_out)
    assert (
        accuracy
        >= mean(row.known_category == majority_class for row in held_out) + 0.25
    )


def test_held_out_ad_scores_meet_auc_threshold(spark, tables):
    held_out = learn_ad_sites(spark, tables).filter("held_out").collect()
    positive_scores, negative_scores = (
        [row.ad_score for row in held_out if row.listed == is_listed]
        for is_listed in (True, False)
    )
    assert (
        mean((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
        >= 0.85
    )
