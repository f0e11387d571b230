"""Test that filtering posts by verdict does not duplicate the verdict expression in the query plan."""

from __future__ import annotations

from lurescope.operators.text_model import pseudo_labels
from lurescope.queries import inputs
from lurescope.reports.examples import case_studies
from tests.helpers import physical_plan
from tests.volumes import recorded_writes


def test_case_studies_compute_reason_codes_once(spark, small_data):
    history = inputs.history(spark, small_data)
    with recorded_writes() as writes:
        case_studies(history)
    assert [write.plan.count("LOW_OVERALL_RISK") for write in writes] == [1]


def test_pseudo_labels_compute_reason_codes_once(spark, small_data):
    assert (
        physical_plan(pseudo_labels(inputs.history(spark, small_data).posts)).count(
            "LOW_OVERALL_RISK"
        )
        == 1
    )
