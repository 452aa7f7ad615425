"""Change jobs against their reference SQL."""

import pytest

from tendara.plans import changes
from tendara.sources.tables import Tables
from tests.conftest import assert_same

CASES = {
    "register_users": changes.REGISTER_USERS_SQL,
    "record_logins": changes.RECORD_LOGINS_SQL,
    "add_certifications": changes.ADD_CERTIFICATIONS_SQL,
    "create_rfqs": changes.CREATE_RFQS_SQL,
    "submit_quotes": changes.SUBMIT_QUOTES_SQL,
    "award_rfqs": changes.AWARD_RFQS_SQL,
    "rfq_lifecycle_state": changes.RFQ_LIFECYCLE_STATE_SQL,
    "create_emergencies": changes.CREATE_EMERGENCIES_SQL,
    "assign_emergencies": changes.ASSIGN_EMERGENCIES_SQL,
    "verify_companies": changes.VERIFY_COMPANIES_SQL,
    "add_projects": changes.ADD_PROJECTS_SQL,
    "create_subscriptions": changes.CREATE_SUBSCRIPTIONS_SQL,
    "cancel_subscriptions": changes.CANCEL_SUBSCRIPTIONS_SQL,
    "route_feedback": changes.ROUTE_FEEDBACK_SQL,
    "apply_view_counts": changes.APPLY_VIEW_COUNTS_SQL,
    "view_counts_by_window": changes.VIEW_COUNTS_BY_WINDOW_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_reference_sql(spark, sf001, duck, name):
    assert_same(getattr(changes, name)(Tables(spark, sf001)), duck, CASES[name])
