"""An e-commerce order warehouse and customer segmentation pipeline built on PySpark."""
