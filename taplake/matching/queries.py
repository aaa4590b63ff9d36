"""Rule-based queries for finding duplicate listings. Each takes a SparkSession and a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from taplake.plans.conform import get_current_listings
from taplake.schemas import PLACE_FIELDS
from taplake.sources.dataset import read_bronze
