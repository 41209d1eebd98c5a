"""Jobs that write data: load variants and warehouse maintenance."""
