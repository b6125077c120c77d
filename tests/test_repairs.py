"""Results that must not depend on partitioning, path forms or stray characters."""
import pytest
from pyspark.sql import types as T

from quarry.operators.ratings import validate_answers


def test_a_typed_line_break_is_not_a_rating(spark):
    answers = spark.createDataFrame([("5\n",), ("5 \n",), (" 5\t",)], "rating_text string")
    assert [r.status for r in validate_answers(answers).collect()] == ["invalid", "invalid", "rated"]
