import sys

from lexmast.cli import main

sys.exit(main())
