"""Territorial housing-market analytics on Spark.

Cleans raw property sales, the postal directory, crime counts, schools,
departments and two JSON document collections (town ratings and profiles),
and computes price, crime and school indicators by postal code, commune,
department and region, with rankings, searches and display reports.
"""
