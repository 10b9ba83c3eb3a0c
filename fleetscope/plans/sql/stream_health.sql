-- After the stream is drained the status equals live status over the whole table.
{{live_status}}
