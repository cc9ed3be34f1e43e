"""fareline: Spark-native cleaning, encoding, enrichment and reporting of trip records.

The package is organised by role:

* ``fareline.sources``   -- reading raw trips and side tables, writing files and database tables
* ``fareline.functions`` -- Column -> Column helpers (boroughs, calendar features, geocoder replies)
* ``fareline.operators`` -- DataFrame -> DataFrame operators (cleaning, encoding, geocoding, reports)
* ``fareline.plans``     -- the batch jobs and the named queries built from the operators
* ``fareline.streaming`` -- the same cleaning and reports over a trip feed read as a stream
"""

__version__ = "0.1.0"
