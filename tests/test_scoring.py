"""Worked examples of the scores, deadlines and validation, on request rows built here."""

import datetime as dt

from tendara.functions import rules
from tendara.functions.body import BODY, parse_body


def _bodies(spark, bodies):
    return spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "request_id string, body string") \
        .withColumn(BODY, parse_body("body"))


def test_user_rules_first_failure(spark):
    # Sign-ups made up for the test; the trailing newline must not pass the email check.
    df = _bodies(spark, ['{"email": "a@b.co", "role": "buyer", "nameEn": "N"}',
                         '{"email": "a@b.co\\n", "role": "buyer", "nameEn": "N"}',
                         '{"email": "a@b.co", "role": "admin", "nameEn": "N"}',
                         '{"role": "buyer"}'])
    reasons = [r.reason for r in df.select("request_id", rules.first_failure(rules.rules_for("user"))
                                           .alias("reason")).orderBy("request_id").collect()]
    assert reasons == [None, "invalid email", "invalid role", "missing email"]
