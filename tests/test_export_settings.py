import json
import os

import pytest

from martflow.sources import sinks


def test_settings_are_read_through_spark(spark, scratch):
    path = os.path.join(scratch, "ConnectOptions.json")
    # Made-up connection settings for the test.
    with open(path, "w") as f:
        json.dump({"user": "mart_writer", "password": "not-a-real-secret", "local_address": "db.example:5432/marts"}, f, indent=2)
    settings = sinks.read_connection_settings(spark, path)
    assert settings["user"] == "mart_writer" and settings["address"] == "db.example:5432/marts"
    assert sinks.jdbc_url(settings["address"]) == "jdbc:postgresql://db.example:5432/marts"
    assert sinks.jdbc_url("jdbc:oracle:thin:@h:1521/x") == "jdbc:oracle:thin:@h:1521/x"


def test_incomplete_settings_are_rejected(spark, scratch):
    path = os.path.join(scratch, "bad.json")
    with open(path, "w") as f:
        json.dump({"user": "u"}, f)
    with pytest.raises(ValueError):
        sinks.read_connection_settings(spark, path)
