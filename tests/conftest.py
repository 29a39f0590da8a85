"""Shared fixtures: one local Spark session for the test run, and a fresh schema per test."""

import pytest

from tablecraft import Schema
from tests.helpers import session


@pytest.fixture(scope="session", autouse=True)
def spark():
    return session()


@pytest.fixture
def schema(spark):
    return Schema.scratch(spark, "test")


@pytest.fixture
def target(schema):
    return schema["target"]
