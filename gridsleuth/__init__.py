"""gridsleuth: fraud and anomaly screening of electricity supply points on Spark.

Raw event tables of a distributor (readings, contracts, work orders,
interruptions, status words and inspection classes) are cleaned and encoded,
turned into fixed-length sequences per supply point, embedded, fused and
screened, all as DataFrame jobs that partition and shuffle by supply point.
"""

__version__ = "0.1.0"
