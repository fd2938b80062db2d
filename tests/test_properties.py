"""Properties: decoding inverts encoding; stream counts equal batch counts however messages arrive."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tripflow.operators import messages as msg
from tripflow.schemas import FHV_MESSAGE

# Made-up field texts: printable, and never holding the ", " separator.
TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FF),
                                    max_size=8).filter(lambda s: ", " not in s and not s.endswith(",")))
ROW = st.tuples(*[TEXT] * 7)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows=st.lists(ROW, min_size=1, max_size=6))
def test_decode_inverts_encode(spark, rows):
    schema = T.StructType([T.StructField(f.name, T.StringType()) for f in FHV_MESSAGE.fields])
    df = spark.createDataFrame(rows, schema)
    messages, rejected = msg.encode_messages(df, "fhv_tripdata")
    assert rejected.count() == 0
    back = sorted(tuple(r) for r in msg.decode_messages(messages, FHV_MESSAGE).collect())
    assert back == sorted(tuple("" if v is None else v for v in r) for r in rows)


PICKUPS = st.lists(st.sampled_from(["7", "74", "", " 7", "x"]), min_size=1, max_size=30)
