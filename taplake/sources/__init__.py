"""Data sources: the paginated API, landed JSON files and the tables of a dataset folder."""
