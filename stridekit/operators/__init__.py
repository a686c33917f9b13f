"""``DataFrame -> DataFrame`` building blocks of the GPS pipeline."""
