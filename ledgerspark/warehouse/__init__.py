"""The star schema: a merchant dimension, one staging table per platform and one fact row per order."""
