"""Tillhouse: a sales warehouse and retail analytics for point-of-sale data, on PySpark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
