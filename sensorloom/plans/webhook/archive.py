"""Archive raw webhook posts before any filtering or cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorloom.operators.flatten import flatten_to_cells
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import INT, LONG, STRING, WEBHOOK_POSTS, struct, string_struct
from sensorloom.sinks.table_set import Table, TableSet
from sensorloom.sources.webhook import (
    GATEWAY_FIELDS,
    MESSAGE_FIELDS,
    gateway_messages,
    parse_posts,
    sensor_messages,
    filter_usable_posts,
)

_POST_KEY_SCHEMA = struct(post_id=LONG)

ARCHIVE_TABLES = {
    "payloads": Table(WEBHOOK_POSTS),
    "sensor_messages": Table(
        struct(
            _POST_KEY_SCHEMA, struct(message_pos=INT), string_struct(*MESSAGE_FIELDS)
        ),
        "csv",
    ),
    "gateway_messages": Table(
        struct(_POST_KEY_SCHEMA, string_struct(*GATEWAY_FIELDS)), "csv"
    ),
}

CELL_TABLES = {
    "cells": Table(
        struct(_POST_KEY_SCHEMA, column_name=STRING, cell_value=STRING), "csv"
    ),
    "flattened_posts": Table(_POST_KEY_SCHEMA),
}


def archive_posts(posts: DataFrame, target: str) -> TableSet:
    """Append new payloads unchanged, plus the raw sensor and gateway messages of usable posts."""
    archive = TableSet(posts.sparkSession, target, ARCHIVE_TABLES)
    new_posts = archive.unseen("payloads", posts, ["post_id"])
    with staged(filter_usable_posts(parse_posts(new_posts)).drop("payload")) as parsed:
        archive.commit(
            append={
                "payloads": new_posts,
                "sensor_messages": sensor_messages(parsed),
                "gateway_messages": gateway_messages(parsed),
            }
        )
    return archive


def flatten_posts_to_cells(posts: DataFrame) -> DataFrame:
    """Flatten usable posts to one name-value row per field, e.g. ``sensorMessages_1_rawData``."""
    documents = filter_usable_posts(parse_posts(posts)).select(
        "post_id", "gatewayMessage", "sensorMessages"
    )
    return flatten_to_cells(documents, ["post_id"])


def flatten_posts(posts: DataFrame, target: str) -> TableSet:
    """Flatten posts that have not been processed yet, and append their cells to a CSV table."""
    output = TableSet(posts.sparkSession, target, CELL_TABLES)
    new_posts = output.unseen("flattened_posts", posts, ["post_id"])
    output.commit(
        append={
            "cells": flatten_posts_to_cells(new_posts),
            "flattened_posts": new_posts,
        }
    )
    return output
