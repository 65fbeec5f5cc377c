"""Jobs that write and maintain the stored Bronze, Silver and Gold tables."""
