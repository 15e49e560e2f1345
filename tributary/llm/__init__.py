"""Operations on text corpora for training data, each over whole tables.

``jobs`` holds one ready-made job per operation over a folder of Parquet
tables; the other modules hold the operators with their general interfaces.
"""
