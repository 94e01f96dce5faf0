"""The Kafka code paths pass format, topic and options through. The Kafka
connector is not on the test classpath, so stand-in reader and writer objects
record the calls instead of sending anything."""

from __future__ import annotations

from hirescope.sources.sinks import write_messages


class _Recorder:
    def __init__(self, calls):
        self.calls = calls

    def __getattr__(self, name):
        def record(*args, **kwargs):
            self.calls.append((name, args, kwargs))
            return self

        return record


class _Frame:
    def __init__(self):
        self.calls = []
        self.write = _Recorder(self.calls)

    def select(self, *cols):
        self.calls.append(("select", cols, {}))
        return self


class _Session:
    def __init__(self):
        self.calls = []
        self.readStream = _Recorder(self.calls)


def test_publish_to_kafka_sends_key_and_value_to_the_topic():
    frame = _Frame()
    write_messages(frame, "", topic="job_data", fmt="kafka", options={"kafka.bootstrap.servers": "b:9092"})
    assert ("select", ("key", "value"), {}) in frame.calls
    assert ("format", ("kafka",), {}) in frame.calls
    assert ("option", ("topic", "job_data"), {}) in frame.calls
    assert ("options", (), {"kafka.bootstrap.servers": "b:9092"}) in frame.calls
    assert frame.calls[-1][0] == "save"
