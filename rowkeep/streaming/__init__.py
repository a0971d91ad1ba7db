"""Structured Streaming loads. Each checkpoints its progress in the warehouse and processes batches idempotently.

Every function starts and returns a streaming query. By default the query processes the available data and stops; pass
a `trigger` such as `{"processingTime": "1 minute"}` to keep it running.
"""

from collections.abc import Mapping
from types import MappingProxyType
from typing import Any

Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})
