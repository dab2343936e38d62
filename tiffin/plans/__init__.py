"""The warehouse's models (bronze views, cleaned orders, fact and dimensions) and the jobs that publish them."""
