"""Reading topics with declared schemas, payload codecs (JSON, key|json lines, Avro, long keys) and sinks."""
