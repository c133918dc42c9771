"""Jobs: each function takes ``(spark, path)``, reads the hotel tables under
``path`` and returns the result DataFrame of one report, check or command."""
