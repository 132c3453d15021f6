"""Revenue analytics on Spark.

Cleans four sales and marketing exports (CRM deals, payments, marketing
touches and ad spend), reconciles payments to deals through IDs found in
free text, and builds commission, marketing ROI and lead score reports as
lazy DataFrame plans.
"""

__version__ = "0.1.0"
