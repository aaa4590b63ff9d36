"""Geospatial processing of listings: coordinate and address cleansing, maps, districts and regions."""
