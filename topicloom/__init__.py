"""Score topics (content tags and people) for every user of a video service with PySpark."""

from topicloom.config import AlsSettings, Rules
from topicloom.jobs.daily import backfill, publish_day
from topicloom.sources.locations import Locations, Source
from topicloom.sources.topic_table import TopicTable

__all__ = [
    "AlsSettings",
    "Locations",
    "Rules",
    "Source",
    "TopicTable",
    "backfill",
    "publish_day",
]
