"""Compare plans that process full HL7 and FHIR message bodies with a pure-Python reference, row by row."""

import pytest

from tests import plain_decoding
from tests.support import assert_rows_equal
from wardlake.plans import bodies


def assert_items_equal(result, expected_items):
    assert_rows_equal(
        result,
        [
            tuple(item[column] for column in result.column_names)
            for item in expected_items
        ],
    )


@pytest.mark.parametrize("plan", [bodies.hl7_fhir_flatten])
def test_every_item_is_decoded(archive, result):
    assert_items_equal(result.drop(["standard"]), plain_decoding.items_in(archive))


@pytest.mark.parametrize("plan", [bodies.stream_current_results])
def test_current_version_of_each_result_is_stored(archive, result):
    assert_items_equal(result, plain_decoding.current_results(archive))


@pytest.mark.parametrize("plan", [bodies.stream_observation_alerts])
def test_each_abnormal_episode_has_one_alert(archive, result):
    assert_rows_equal(result, plain_decoding.reference_episodes(archive))


@pytest.mark.parametrize("plan", [bodies.facility_census])
def test_hourly_census_matches_reference(archive, result):
    assert_rows_equal(result, plain_decoding.reference_census(archive))
