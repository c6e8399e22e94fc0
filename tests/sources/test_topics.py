from unittest.mock import Mock, patch

from pyspark.sql import DataFrameWriter

from tapewright.cli.options import sink
from tapewright.sources.topics import KafkaTopic
from tests.building import at, collect_tuples

# These tests never connect to a broker; the address is a placeholder.
TOPIC = KafkaTopic("broker.example:9092", "ticks")


def test_reads_from_earliest_offset_in_bounded_batches(frame):
    reader = Mock()
    reader.option.return_value = reader
    records = [
        (5, at("02-18 14:30"), '{"ticker": "Ünï"}'.encode(), 0),
        (5, at("02-18 14:31"), None, 1),
    ]
    reader.load.return_value = frame(
        "offset long, timestamp timestamp, value binary, partition int", records
    )

    messages_df = TOPIC.read_stream(Mock(readStream=reader), batch_size=10)

    reader.option.assert_called_once_with("maxOffsetsPerTrigger", 10)
    assert (
        reader.load.call_args.kwargs.items()
        >= {"subscribe": "ticks", "startingOffsets": "earliest"}.items()
    )
    assert collect_tuples(messages_df.drop("sent_at")) == [
        (5, '{"ticker": "Ünï"}', 0),
        (5, None, 1),
    ]


def test_send_writes_to_named_kafka_topic():
    messages_df = Mock()
    TOPIC.send(messages_df)
    assert (
        messages_df.write.save.call_args.kwargs.items()
        >= {"format": "kafka", "topic": "ticks"}.items()
    )


def test_topic_url_sets_reader_options_and_message_key(frame):
    topic = sink("kafka://broker.example:9092/ticks?minPartitions=64&key=ticker")
    reader = Mock()
    topic.read_stream(Mock(readStream=reader))
    assert (
        reader.load.call_args.kwargs.items()
        >= {"subscribe": "ticks", "minPartitions": "64"}.items()
    )
    with patch.object(DataFrameWriter, "save", autospec=True) as save:
        topic.send(frame("value string", [('{"ticker": "AAA"}',)]))
    assert collect_tuples(save.call_args.args[0]._df, "key") == [("AAA",)]
