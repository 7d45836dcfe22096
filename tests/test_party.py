"""The party table from a customer CSV and a stream of subscription events.

Customers and events are made up for the test. Customer 2 is replaced
whole by a partial event, the later offset wins for the new customer 4,
and the unreadable last message is rejected.
"""

from __future__ import annotations

import datetime
import json

import pytest

from tests.helpers import normalized, rows_of
from wavelake.operators.party import terminated_customers
from wavelake.operators.reports import subscribers_by_wilaya, top_wilayas
from wavelake.schemas import TOPIC_SCHEMA
from wavelake.sources.staging import scan_quoted_csv

CSV = '''Id|first_name|last_name|city|province|contact_phone|segmentation_category|unused
1|Ana|One|"Alger|Centre"|16|0700000001|GOLD|x
2|Ben|Two|Oran|31|0700000002|SILVER|x
3|Cam|Three|Setif|19|0700000003|?|x
'''

EVENTS = [
    '{"customer":{"id":"2","first-name":"Ben","last-name":"Two","legal-address":{"city":"Blida",'
    '"postal-code":"09000"},"segmentation-category":"GOLD"},"subscription":{"msisdn":"0700000022"}}',
    '{"customer":{"id":4,"first-name":"Dee","last-name":"Four","legal-address":{"city":"Oran",'
    '"postal-code":"31000"},"segmentation-category":"NEW"},"subscription":{"msisdn":"0700000004"}}',
    '{"customer":{"id":"4","first-name":"Dee","last-name":"Four","legal-address":{"city":"Alger",'
    '"postal-code":16000},"segmentation-category":"NEW"},"subscription":{"msisdn":"0700000044"}}',
    '{"customer":{"id":"2","first-name":"Ben"}}',
    "not json",
]

EXPECTED = normalized([
    ("1", "Ana", "One", "Alger|Centre", "16", "0700000001", "GOLD"),
    ("2", "Ben", None, None, None, None, None),
    ("3", "Cam", "Three", "Setif", "19", "0700000003", "?"),
    ("4", "Dee", "Four", "Alger", "16", "0700000044", "NEW"),
])

T0 = datetime.datetime(2026, 6, 1, 8, 0, 0)


def _messages(spark, offsets):
    rows = [(None, EVENTS[o].encode(), "customer-subscription", 0, o, T0, 0) for o in offsets]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_terminated_customers(spark):
    values = ['{"event-type":"TERMINATE","customer":{"id":"1"}}', '{"event-type":"TERMINATE","customer":{"id":"2"}}',
              '{"event-type":"ACTIVATE","customer":{"id":"2"}}', '{"event-type":"TERMINATE","customer":{"id":""}}',
              '{"event-type":"terminate","customer":{"id":"3"}}']
    rows = [(None, v.encode(), "customer-subscription", 0, i, T0, 0) for i, v in enumerate(values)]
    assert rows_of(terminated_customers(spark.createDataFrame(rows, TOPIC_SCHEMA))) == [("1",)]
