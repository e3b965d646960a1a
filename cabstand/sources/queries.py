"""Built-in queries that run the readers on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.basics import integer_divide
from cabstand.operators.running import position_bucket, with_row_number
from cabstand.sources.dataset import Dataset
