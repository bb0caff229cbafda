"""Kafka options, with stand-ins for the connector's reader and writer, since there is no broker here."""

from __future__ import annotations

import json
import os

import pytest

from cases import VECTORS
from skytrace.__main__ import main
from skytrace.schemas import MESSAGE_FIELDS
from skytrace.sinks.kafka import kafka_publish, kafka_publish_stream
from skytrace.sources.log import LOG_SCHEMA, kafka_source


class Recorder:
    """Notes format, options and trigger, and gives `result` in the end."""

    def __init__(self, result=None):
        self.options, self.result = {}, result

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def trigger(self, **trigger):
        self.options["trigger"] = trigger
        return self

    def load(self):
        return self.result

    save = start = load


class Session:
    def __init__(self, records):
        self.read, self.readStream = Recorder(records), Recorder(records)


@pytest.fixture()
def session(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    return Session(spark.createDataFrame([(None, bytearray(b"{}"), "positions", 1, 7, None, 0)], schema))


def test_stream_options(session):
    log = kafka_source(session, "b:1", "positions")
    assert {f.name: f.dataType for f in log.schema} == {f.name: f.dataType for f in LOG_SCHEMA}
    assert session.readStream.options == {
        "format": "kafka", "kafka.bootstrap.servers": "b:1", "subscribe": "positions", "startingOffsets": "latest",
    }
    assert session.read.options == {}


def test_offset_maps_name_every_partition(session):
    kafka_source(session, "b:1", "positions", {"1": 70, 4: 5}, partitions=3)
    assert json.loads(session.readStream.options["startingOffsets"]) == {"positions": {"0": -2, "1": 70, "2": -2, "4": 5}}


def test_batch_starts_at_the_first_offset(session):
    assert kafka_source(session, "b:1", "positions", streaming=False).first().log_offset == 7
    assert session.read.options["startingOffsets"] == "earliest"
    with pytest.raises(ValueError):
        kafka_source(session, "b:1", "positions", "latest", streaming=False)


class Messages:
    """Stand-in for a table or stream of messages."""

    def __init__(self):
        self.write, self.writeStream, self.columns = Recorder(), Recorder(), None

    def select(self, *columns):
        self.columns = columns
        return self


def test_publish_options():
    messages = Messages()
    kafka_publish(messages, "b:1", "positions")
    target = {"format": "kafka", "kafka.bootstrap.servers": "b:1", "topic": "positions"}
    assert messages.columns == ("value",) and messages.write.options == target
    kafka_publish_stream(messages, "b:1", "positions", "/chk", "10 seconds")
    assert messages.writeStream.options == target | {"checkpointLocation": "/chk", "trigger": {"processingTime": "10 seconds"}}


def test_publish_command(spark, scratch_dir, monkeypatch):
    sent = []

    def keep(messages, brokers, topic, checkpoint, trigger):
        def write(batch, _):
            sent.extend(json.loads(bytes(r.value)) for r in batch.collect())

        return messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    monkeypatch.setattr("skytrace.sinks.kafka.kafka_publish_stream", keep)
    os.makedirs(f"{scratch_dir}/docs")
    with open(f"{scratch_dir}/docs/fetch.json", "w") as file:
        file.write('{"time": 1, "states": [' + ",".join(VECTORS) + "]}\n")
    for _ in range(2):  # a second run finds nothing new
        main(["publish", f"{scratch_dir}/docs", "--brokers", "b:1", "--checkpoint-dir", f"{scratch_dir}/chk"])
    assert sorted(m["flight_id"] for m in sent) == ["", "800aaa", "800def", "AIC101", "UNKNOWN"]
    assert all(set(m) <= set(MESSAGE_FIELDS) for m in sent)
