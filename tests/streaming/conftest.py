"""Test setup for a streaming source directory that receives messages one file at a time."""

import json
import os
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
