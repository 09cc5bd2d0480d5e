"""Analytics for cashless event payments on Spark.

``model`` declares the input tables; ``functions`` holds column
expressions; ``operators`` the reusable steps (de-duplicated ledger,
product dimension, commission, balances, profiles, anonymization);
``plans`` the analyses; ``sources`` ingest and storage jobs; ``streaming``
the jobs that keep views current as ledger files arrive.
"""
