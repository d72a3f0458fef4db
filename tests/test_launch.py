"""The service from a settings file."""

import pytest

from nearfield.streaming import __main__ as command
from nearfield.streaming import launch

VALUES = {"file.path.airport": "sites.csv", "kafka.brokers": "one:9092,two:9092", "topic.name.user": "t",
          "topic.name.result": "out"}


def _file(folder, values):
    path = folder / "service.properties"
    path.write_text("# comment=1\n\n" + "".join(f" {k} = {v} \n" for k, v in values.items()), encoding="utf-8")
    return str(path)


@pytest.mark.parametrize("key", launch.REQUIRED)
def test_missing_and_blank_values_are_named(tmp_path, key):
    for values in ({k: v for k, v in VALUES.items() if k != key}, VALUES | {key: "  "}):
        with pytest.raises(ValueError, match=key.replace(".", r"\.")):
            command.main([_file(tmp_path, values)])


def test_settings(spark, tmp_path):
    values = launch.read_settings(_file(tmp_path, VALUES | {"checkpoint.path": "/c=1", "other": "kept"}))
    assert values == VALUES | {"checkpoint.path": "/c=1", "other": "kept"}
    settings = launch.service_settings(spark, values)
    assert (settings.source.brokers, settings.source.topic, settings.source.replay_dir) == ("one:9092,two:9092", "t", None)
    assert (settings.sink.brokers, settings.sink.topic, settings.sink.folder) == ("one:9092,two:9092", "out", None)
    assert settings.trigger == {"processingTime": "1 second"}
