"""Monthly customer and craftsman data marts, and the jobs that refresh them."""
